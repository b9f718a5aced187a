-- The outcome of the five standard tests.
-- uses: configured_test_plan
-- with: analysis_plan = standard_plan
SELECT test_kind AS test, value_column, group_column, n, statistic, dof, p_value, effect_size, is_significant
FROM analysis_plan JOIN configured_test_plan USING (test_id)
WHERE status = 'ok'
