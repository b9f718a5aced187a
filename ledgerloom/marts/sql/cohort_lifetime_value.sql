-- Each acquisition cohort, month by month.
-- uses: stage_transactions
WITH aged AS (
    SELECT *, date_trunc('month', min(txn_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month,
           date_diff('month', cohort_month, txn_date) AS age,
           date_diff('month', cohort_month, max(txn_date) OVER ()) AS last_age
    FROM stage_transactions),
calendar AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size, unnest(range(max(last_age) + 1)) AS age
    FROM aged
    GROUP BY cohort_month),
months AS (
    SELECT cohort_month, age::INT AS age, cohort_size, count(DISTINCT customer_id) AS active_customers,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS spend
    FROM calendar LEFT JOIN aged USING (cohort_month, age)
    GROUP BY ALL)
SELECT *, sum(spend) OVER (PARTITION BY cohort_month ORDER BY age) AS cumulative_spend,
       cumulative_spend::DOUBLE / cohort_size AS value_per_customer
FROM months
