-- Nulls in the required columns of each batch.
WITH counts AS (
    SELECT batch_date,
           unnest(['transaction_id', 'customer_id', 'txn_date', 'amount']) AS column_name,
           count(*) AS row_count,
           unnest([count(transaction_id), count(customer_id), count(txn_date), count(amount)]) AS filled
    FROM incoming_transactions
    GROUP BY batch_date)
SELECT batch_date, column_name, row_count, row_count - filled AS failures, failures = 0 AS passed FROM counts
