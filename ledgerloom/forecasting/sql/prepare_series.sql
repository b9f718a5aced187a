-- The points that have a value.
-- uses: series_points
SELECT series_id, ds, y, row_number() OVER (PARTITION BY series_id ORDER BY ds) AS obs_number
FROM series_points
WHERE y IS NOT NULL
