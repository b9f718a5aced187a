-- Each amount with its period, for a test per customer.
-- uses: stage_transactions
SELECT customer_id AS test, amount, txn_date < DATE '2023-10-02' AS in_first FROM stage_transactions
