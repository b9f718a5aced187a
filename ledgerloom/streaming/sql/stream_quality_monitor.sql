-- Faulty and late rows per batch.
SELECT batch_date, count(*) AS row_count,
       count(*) FILTER (transaction_id IS NULL OR customer_id IS NULL OR txn_date IS NULL OR amount IS NULL)
           AS missing_required,
       count(*) FILTER (isnan(amount) OR amount < 0 OR amount > 1000000) AS bad_amount,
       count(*) FILTER (default_flag NOT IN (0, 1) OR churn_flag NOT IN (0, 1)) AS bad_flag,
       count(*) FILTER (ltv_segment NOT IN ('STARTER', 'GROWTH', 'LOYAL', 'CHAMPION', 'CHURNED')) AS bad_segment,
       count(*) FILTER (txn_date::DATE < batch_date) AS late_rows,
       count(*) >= 20 AS gate_passed
FROM incoming_transactions
GROUP BY batch_date
