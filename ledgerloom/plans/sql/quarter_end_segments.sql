-- Each customer's current segment as known at each quarter end.
-- uses: cleaned_transactions
WITH known AS (
    SELECT last_day(month) AS effective_date, cleaned_transactions.*
    FROM range(DATE '2022-03-01', DATE '2024-01-01', INTERVAL 3 MONTH) months(month)
    JOIN cleaned_transactions ON ingested_at IS NULL OR ingested_at::DATE <= last_day(month)
    QUALIFY row_number() OVER (
        PARTITION BY month, transaction_id
        ORDER BY ingested_at DESC NULLS LAST, customer_id, txn_date, amount, merchant_category, channel,
                 credit_tier, default_flag, churn_flag, ltv_segment) = 1)
SELECT customer_id, effective_date,
       first(ltv_segment ORDER BY ingested_at DESC NULLS LAST, txn_date DESC, transaction_id DESC) AS ltv_segment
FROM known
GROUP BY ALL
