-- Every delivered row with the columns that break the landing constraints.
SELECT *, concat_ws(',',
    if(transaction_id IS NULL OR length(transaction_id) > 36, 'transaction_id', NULL),
    if(customer_id IS NULL OR length(customer_id) > 36, 'customer_id', NULL),
    if(txn_date IS NULL, 'txn_date', NULL),
    if(amount IS NULL, 'amount', NULL),
    if(length(merchant_category) > 64, 'merchant_category', NULL),
    if(length(channel) > 32, 'channel', NULL),
    if(length(credit_tier) > 32, 'credit_tier', NULL),
    if(default_flag NOT BETWEEN -9 AND 9, 'default_flag', NULL),
    if(churn_flag NOT BETWEEN -9 AND 9, 'churn_flag', NULL),
    if(length(ltv_segment) > 32, 'ltv_segment', NULL)) AS faulty_columns
FROM incoming_transactions
