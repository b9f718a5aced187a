-- The trailing default rate on each day a customer transacts.
-- uses: stage_transactions
SELECT DISTINCT customer_id, txn_date,
       count(*) OVER last_90_days AS txns_last_90d,
       (sum(default_flag) OVER last_90_days)::BIGINT AS defaults_last_90d,
       sign(defaults_last_90d)
           * ((20000::HUGEINT * abs(defaults_last_90d) + txns_last_90d) // (2 * txns_last_90d))
           / 1e4 AS rolling_90d_default_rate
FROM stage_transactions
WINDOW last_90_days AS (PARTITION BY customer_id ORDER BY txn_date RANGE INTERVAL 90 DAYS PRECEDING)
