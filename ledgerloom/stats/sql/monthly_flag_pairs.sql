-- Both flags of each transaction, for a test per category and month.
-- uses: stage_transactions
SELECT {'merchant_category': merchant_category, 'txn_month': date_trunc('month', txn_date)::DATE} AS test,
       default_flag AS a, churn_flag AS b
FROM stage_transactions
WHERE merchant_category IS NOT NULL AND a IN (0, 1) AND b IN (0, 1)
