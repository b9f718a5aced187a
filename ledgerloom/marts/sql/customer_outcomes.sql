-- What each customer did in the 90 days after the validation cutoff.
-- uses: stage_transactions
SELECT customer_id, count(*) AS made, count(*) FILTER (default_flag = 1) AS defaulted,
       bool_or(churn_flag = 1) AS flagged
FROM stage_transactions
WHERE txn_date BETWEEN DATE '2023-10-01' AND DATE '2023-12-29'
GROUP BY customer_id
