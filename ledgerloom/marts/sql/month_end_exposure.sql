-- Each customer's exposure at each month end, from the transactions dated up to then.
-- uses: stage_transactions
WITH known AS (
    SELECT last_day(month) AS as_of, stage_transactions.*
    FROM range(DATE '2022-01-01', DATE '2024-01-01', INTERVAL 1 MONTH) months(month)
    JOIN stage_transactions ON txn_date <= last_day(month)),
voted AS (SELECT *, count(credit_tier) OVER (PARTITION BY as_of, customer_id, credit_tier) AS votes FROM known)
SELECT as_of, customer_id,
       first(credit_tier ORDER BY votes DESC, credit_tier) AS dominant_credit_tier,
       count(*) FILTER (txn_date >= as_of - 90) AS txns_last_90d,
       sum(default_flag) FILTER (txn_date >= as_of - 90) AS defaults_last_90d,
       sum(default_flag)::BIGINT AS lifetime_defaults
FROM voted
GROUP BY ALL
