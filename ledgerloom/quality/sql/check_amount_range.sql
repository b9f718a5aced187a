-- Landed rows whose amount is out of range.
SELECT transaction_id, customer_id, txn_date, amount,
       CASE WHEN isnan(amount) THEN 'not_a_number'
            WHEN amount < 0 THEN 'below_min'
            WHEN amount > 1000000 THEN 'above_max' END AS violation
FROM landed_transactions
WHERE violation IS NOT NULL
