-- Amounts between every two credit tiers.
-- uses: rank_results
SELECT test[1] AS first_group, test[2] AS second_group, n0, n1, statistic AS u_statistic,
       round_even(p_value, 6) AS p_value, round_even(effect_size, 4) AS rank_biserial_r,
       p_value < 0.05 AS is_significant
FROM rank_results
