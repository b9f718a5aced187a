-- ARIMA(1,1,0) scored on each fold.
-- uses: expanding_folds, first_order_fits
WITH paired AS (
    SELECT f.*, y,
           last_y + last_change * list_sum([pow(phi, k + 1) FOR k IN range(place - train_size)]) AS forecast
    FROM expanding_folds f
    ASOF LEFT JOIN first_order_fits m ON m.series_id = f.series_id AND f.train_end >= m.fitted_at
    JOIN series_points p ON p.series_id = f.series_id AND p.ds BETWEEN test_start AND test_end),
scored AS (
    SELECT series_id, fold, train_size, test_size,
           if(bool_and(coalesce(y = 0 OR (y <> 0 AND isfinite(forecast)), false)),
              avg(abs(y - forecast) / abs(y)) FILTER (y <> 0), NULL) AS mape
    FROM paired
    GROUP BY ALL)
SELECT *, if(mape <= 0.08, 'PASS', 'FAIL') AS status,
       if(count(mape) OVER all_folds = count(*) OVER all_folds, avg(mape) OVER all_folds, NULL) AS mean_mape
FROM scored
WINDOW all_folds AS (PARTITION BY series_id)
