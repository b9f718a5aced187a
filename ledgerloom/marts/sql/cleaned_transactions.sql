-- Every landed row with one spelling for its text, its amount in cents and 0 for a missing flag.
SELECT * REPLACE (
    lower(trim(transaction_id, ' ')) AS transaction_id,
    lower(trim(customer_id, ' ')) AS customer_id,
    TRY_CAST(amount::VARCHAR AS DECIMAL(18, 2)) AS amount,
    lower(trim(merchant_category, ' ')) AS merchant_category,
    lower(trim(channel, ' ')) AS channel,
    upper(trim(credit_tier, ' ')) AS credit_tier,
    coalesce(default_flag, 0) AS default_flag,
    coalesce(churn_flag, 0) AS churn_flag,
    upper(trim(ltv_segment, ' ')) AS ltv_segment)
FROM landed_transactions
