-- ARIMA(1,1,0) as it would be fitted after each observation.
-- uses: prepare_series
WITH changes AS (
    SELECT *, y - lag(y) OVER in_time AS z, lag(y) OVER in_time - lag(y, 2) OVER in_time AS z_before
    FROM prepare_series
    WINDOW in_time AS (PARTITION BY series_id ORDER BY ds))
SELECT series_id, ds AS fitted_at, obs_number AS n_obs, y AS last_y, if(obs_number >= 3, z, NULL) AS last_change,
       coalesce(sum(z * z_before) OVER so_far / nullif(sum(z_before * z_before) OVER so_far, 0), 0) AS phi
FROM changes
WINDOW so_far AS (PARTITION BY series_id ORDER BY ds)
