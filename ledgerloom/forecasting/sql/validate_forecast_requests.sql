-- Each request with its defaults and its first fault.
-- uses: prepare_series
WITH sizes AS (SELECT series_id, count(*) AS n FROM prepare_series GROUP BY series_id)
SELECT request_id, coalesce(periods, 30) AS periods, coalesce(freq, 'day') AS freq, coalesce(n, 0) AS n_obs,
       CASE WHEN NOT abs(coalesce(additive_weight, 0.6) + coalesce(arima_weight, 0.4) - 1) <= 1e-9
                THEN 'bad_weights'
            WHEN r.periods < 1 THEN 'bad_periods'
            WHEN r.freq NOT IN ('hour', 'day', 'week') THEN 'bad_freq'
            WHEN arima_order IS NOT NULL
                    AND least(coalesce(arima_order.p, -1), coalesce(arima_order.d, -1), coalesce(arima_order.q, -1)) < 0
                THEN 'bad_order'
            WHEN NOT isfinite(changepoint_prior_scale) OR changepoint_prior_scale <= 0 THEN 'bad_prior'
            WHEN series_id IS NULL OR series_id NOT IN (SELECT series_id FROM demand_series) THEN 'unknown_series'
            WHEN n_obs < 10 THEN 'too_short'
            ELSE 'ok' END AS status
FROM forecast_requests r LEFT JOIN sizes USING (series_id)
