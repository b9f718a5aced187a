-- The outcome of each test of the analysis plan.
-- uses: independence_results, rank_results
-- with: amount_samples = planned_samples
WITH found AS (
    SELECT test_id, n, statistic, dof, p_value, effect_size
    FROM analysis_plan JOIN independence_results ON test[1] = value_column AND test[2] = group_column
    WHERE test_kind = 'chi_square'
    UNION ALL
    SELECT test, n, statistic, NULL, p_value, effect_size FROM rank_results)
SELECT test_id, if(n IS NULL, 'skipped', 'ok') AS status, n, round_even(statistic, 4) AS statistic, dof,
       round_even(p_value, 6) AS p_value, round_even(effect_size, 4) AS effect_size,
       p_value < coalesce(nullif(alpha, 'NaN'), 0.05) AS is_significant
FROM analysis_plan LEFT JOIN found USING (test_id)
