-- Each customer with their transactions and defaults of the trailing 90 days.
-- uses: customer_dimension, reporting_date
WITH recent AS (
    SELECT customer_id, count(*) AS txns, sum(default_flag)::BIGINT AS defaults_last_90d
    FROM stage_transactions
    WHERE txn_date >= (SELECT as_of - 90 FROM reporting_date)
    GROUP BY customer_id)
SELECT customer_dimension.*, coalesce(txns, 0) AS txns_last_90d, defaults_last_90d
FROM customer_dimension LEFT JOIN recent USING (customer_id)
