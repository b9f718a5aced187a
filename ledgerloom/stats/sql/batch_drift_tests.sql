-- Each batch against the history.
-- uses: independence_results, rank_results
-- with: label_pairs = drift_labels, amount_samples = drift_amounts
WITH sizes AS (SELECT test, count(*) FILTER (b) AS n0, count(*) FILTER (NOT b) AS n1 FROM label_pairs GROUP BY test),
found AS (FROM rank_results UNION ALL BY NAME FROM independence_results JOIN sizes USING (test))
SELECT test.*, n0 AS n_history, n1 AS n_batch, round_even(statistic, 4) AS statistic,
       round_even(p_value, 6) AS p_value, round_even(effect_size, 4) AS effect_size, p_value < 0.05 AS drifted
FROM found
WHERE n0 > 0 AND n1 > 0
