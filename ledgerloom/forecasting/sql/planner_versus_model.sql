-- Each scored submission against ARIMA(1,1,0) fitted at its origin.
-- uses: estimate_mape, first_order_fits
WITH replayed AS (
    SELECT e.*, n_obs,
           last_y + last_change * list_sum([pow(phi, k + 1) FOR k IN range(e.place - seen.place)]) AS forecast
    FROM paired_estimates e
    ASOF LEFT JOIN first_order_fits m ON m.series_id = e.series_id AND e.origin >= m.fitted_at
    ASOF LEFT JOIN series_points seen ON seen.series_id = e.series_id AND e.origin >= seen.ds
    WHERE e.y <> 0),
scored AS (
    SELECT series_id, planner, origin, coalesce(n_obs, 0) AS n_train,
           if(bool_and(coalesce(isfinite(forecast), false)), avg(abs(y - forecast) / abs(y)), NULL) AS model_mape
    FROM replayed
    GROUP BY ALL)
SELECT series_id, planner, origin, n_train, mape AS planner_mape, model_mape,
       CASE WHEN abs(mape - model_mape) <= 1e-9 THEN 'tie'
            WHEN mape < model_mape THEN 'planner'
            WHEN mape > model_mape THEN 'model' END AS winner
FROM estimate_mape JOIN scored USING (series_id, planner, origin)
WHERE mape IS NOT NULL
