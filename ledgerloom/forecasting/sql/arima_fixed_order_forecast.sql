-- 30 steps of ARIMA(1,1,0).
-- uses: first_order_fits, future_calendar
WITH steps AS (
    SELECT *, last_y + last_change * list_sum([pow(phi, k + 1) FOR k IN range(step)]) AS forecast
    FROM (FROM first_order_fits QUALIFY n_obs = max(n_obs) OVER (PARTITION BY series_id))
    JOIN future_calendar USING (series_id))
SELECT series_id, step, ds, n_obs, if(isfinite(phi), phi, NULL) AS phi,
       if(isfinite(forecast), forecast, NULL) AS arima_forecast
FROM steps
WHERE n_obs >= 3
