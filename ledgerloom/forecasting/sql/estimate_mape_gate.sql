-- Each planner's record for each series against the 8% gate.
-- uses: estimate_mape
WITH folds AS (
    SELECT *, row_number() OVER (PARTITION BY series_id, planner ORDER BY origin) AS fold
    FROM estimate_mape
    WHERE n_paired > 0)
SELECT series_id, planner, count(*)::INT AS n_folds, (count(*) - count(mape))::INT AS undefined_folds,
       coalesce(string_agg(fold, ',' ORDER BY fold) FILTER (mape > 0.08), '') AS failing_folds,
       failing_folds = '' AS passed,
       max(mape) AS max_mape,
       CASE WHEN undefined_folds > 0 THEN NULL
            WHEN min(mape) = max(mape) THEN 0
            ELSE regr_slope(mape, fold) END AS mape_slope,
       coalesce(mape_slope > 0, false) AS degrading
FROM folds
GROUP BY series_id, planner
