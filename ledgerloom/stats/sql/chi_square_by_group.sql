-- Default against churn within each category and month.
-- uses: independence_results
-- with: label_pairs = monthly_flag_pairs
SELECT test.*, n, statistic AS chi2_stat, dof, round_even(p_value, 6) AS p_value, effect_size AS cramers_v,
       p_value < 0.05 AS is_significant
FROM independence_results
