-- Each customer's earlier amounts against their recent ones.
-- uses: rank_results
-- with: amount_samples = customer_samples
SELECT test AS customer_id, n0, n1, statistic AS u_statistic, round_even(p_value, 6) AS p_value,
       effect_size AS rank_biserial_r, p_value < 0.05 AS is_significant
FROM rank_results
