-- The newest cleaned version of each transaction.
-- uses: cleaned_transactions
SELECT *
FROM cleaned_transactions
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY ingested_at DESC NULLS LAST, customer_id, txn_date, amount, merchant_category, channel,
             credit_tier, default_flag, churn_flag, ltv_segment) = 1
