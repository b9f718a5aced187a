-- Each batch's rows and amounts by fate.
-- uses: cleaned_transactions
-- with: landed_transactions = routed_rows
WITH ranked AS (
    SELECT *, rank() OVER (
        PARTITION BY transaction_id
        ORDER BY ingested_at DESC NULLS LAST, customer_id, txn_date, amount, merchant_category, channel,
                 credit_tier, default_flag, churn_flag, ltv_segment) AS version
    FROM cleaned_transactions),
fates AS (
    SELECT batch_date, amount, CASE
        WHEN turned_away IS NOT NULL THEN turned_away
        WHEN version > 1 THEN 'superseded'
        WHEN row_number() OVER (PARTITION BY transaction_id, version ORDER BY batch_date NULLS FIRST) = 1 THEN 'staged'
        ELSE 'repeated' END AS fate
    FROM ranked)
SELECT batch_date, fate, count(*) AS row_count, coalesce(sum(amount), 0) AS amount_total,
       count(*) - count(amount) AS unvalued_rows
FROM fates
WHERE batch_date IS NOT NULL
GROUP BY ALL
