-- The error of each submission.
-- uses: paired_estimates
SELECT series_id, planner, origin, count(*) AS n_estimates, count(place) AS n_paired,
       if(bool_or(place IS NOT NULL AND (y IS NULL OR (y <> 0 AND estimate IS NULL))), NULL,
          favg(abs(y - estimate) / abs(y)) FILTER (y <> 0)) AS mape
FROM paired_estimates
GROUP BY ALL
