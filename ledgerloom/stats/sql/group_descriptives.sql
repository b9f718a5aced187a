-- Exact descriptives of amounts by each flag.
-- uses: stage_transactions
SELECT col_group, group_value, count(*) AS n,
       round_even(quantile_cont(amount::DOUBLE, 0.5), 4) AS median,
       round_even(avg(amount), 4) AS mean,
       round_even(quantile_cont(amount::DOUBLE, 0.75) - quantile_cont(amount::DOUBLE, 0.25), 4) AS iqr,
       round_even(stddev_pop(amount::DOUBLE), 4) AS std
FROM stage_transactions UNPIVOT (group_value FOR col_group IN (default_flag, churn_flag))
WHERE amount IS NOT NULL AND group_value IN (0, 1)
GROUP BY ALL
