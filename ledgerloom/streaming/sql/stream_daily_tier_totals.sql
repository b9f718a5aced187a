-- Daily totals per credit tier over the winning versions.
-- uses: stage_transactions
SELECT txn_date, coalesce(credit_tier, 'unknown') AS credit_tier, count(*) AS transactions,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS spend, sum(default_flag)::BIGINT AS defaults
FROM stage_transactions
GROUP BY ALL
