-- For each batch, its own staged rows and all of the history.
-- uses: stage_transactions, staged_batches
SELECT *, false AS in_first FROM staged_batches
UNION ALL BY NAME
SELECT *, true AS in_first, unnest((SELECT list(DISTINCT batch_date) FROM staged_batches)) AS batch_date
FROM stage_transactions
