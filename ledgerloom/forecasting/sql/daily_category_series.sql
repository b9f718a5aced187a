-- Gap-free daily totals per category and channel.
-- uses: stage_transactions
WITH days AS (
    SELECT merchant_category, channel,
           unnest(generate_series(min(txn_date), DATE '2023-12-31', INTERVAL 1 DAY))::DATE AS txn_date
    FROM stage_transactions
    WHERE merchant_category IS NOT NULL AND channel IS NOT NULL
    GROUP BY merchant_category, channel)
SELECT merchant_category, channel, txn_date::TIMESTAMP AS ds, count(transaction_id) AS transactions,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS spend, coalesce(sum(default_flag), 0)::BIGINT AS defaults
FROM days LEFT JOIN stage_transactions USING (merchant_category, channel, txn_date)
GROUP BY ALL
