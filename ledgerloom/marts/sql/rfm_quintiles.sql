-- Each customer's quintile by recency, frequency and spend, 1 being the best.
-- uses: customer_dimension, reporting_date
SELECT *,
       ((SELECT as_of FROM reporting_date) - last_txn_date)::INT AS days_since_last_txn,
       ntile(5) OVER (ORDER BY last_txn_date DESC, customer_id)::INT AS r,
       ntile(5) OVER (ORDER BY total_transactions DESC, customer_id)::INT AS f,
       ntile(5) OVER (ORDER BY total_spend DESC NULLS LAST, customer_id)::INT AS m
FROM customer_dimension
