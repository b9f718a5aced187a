-- Each delivered batch, staged on its own.
-- uses: cleaned_transactions
-- with: landed_transactions = accepted_deliveries
SELECT *
FROM cleaned_transactions
QUALIFY row_number() OVER (
    PARTITION BY batch_date, transaction_id
    ORDER BY ingested_at DESC NULLS LAST, customer_id, txn_date, amount, merchant_category, channel,
             credit_tier, default_flag, churn_flag, ltv_segment) = 1
