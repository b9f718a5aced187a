-- The stream must end with the batch result.
-- uses: stage_transactions
SELECT * FROM stage_transactions
