-- The estimate that counts for each submission and day, with that day's point if there is one.
-- uses: series_points
WITH winners AS (
    SELECT *, if(isfinite(yhat), yhat, NULL) AS estimate
    FROM planner_estimates
    WHERE ds IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY series_id, planner, origin, ds ORDER BY ingested_at DESC NULLS LAST, estimate) = 1)
SELECT series_id, planner, origin, ds, estimate, y, place
FROM winners LEFT JOIN series_points USING (series_id, ds)
