-- Each categorical attribute against default and churn.
-- uses: independence_results
SELECT test[1] AS col_categorical, test[2] AS col_binary, n, round_even(statistic, 4) AS chi2_stat, dof,
       round_even(p_value, 6) AS p_value, round_even(effect_size, 4) AS cramers_v, p_value < 0.05 AS is_significant
FROM independence_results
WHERE NOT suffix(test[1], '_flag') AND suffix(test[2], '_flag')
