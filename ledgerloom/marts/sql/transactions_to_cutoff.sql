-- The staged transactions dated up to the validation cutoff.
-- uses: stage_transactions
SELECT * FROM stage_transactions WHERE txn_date <= DATE '2023-09-30'
