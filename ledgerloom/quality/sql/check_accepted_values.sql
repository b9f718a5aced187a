-- Delivered flags and segments outside their allowed sets.
WITH strays AS (
    SELECT 'default_flag' AS column_name, default_flag::VARCHAR AS bad_value, batch_date
    FROM incoming_transactions WHERE default_flag NOT IN (0, 1)
    UNION ALL
    SELECT 'churn_flag', churn_flag::VARCHAR, batch_date
    FROM incoming_transactions WHERE churn_flag NOT IN (0, 1)
    UNION ALL
    SELECT 'ltv_segment', ltv_segment, batch_date
    FROM incoming_transactions WHERE ltv_segment NOT IN ('STARTER', 'GROWTH', 'LOYAL', 'CHAMPION', 'CHURNED'))
SELECT column_name, bad_value, count(*) AS occurrences, min(batch_date) AS first_batch_date
FROM strays
GROUP BY ALL
