-- The labels a and b of each transaction, for a test of every two label columns.
-- uses: transaction_labels
SELECT [a.column_name, b.column_name] AS test, a.label AS a, b.label AS b
FROM transaction_labels a JOIN transaction_labels b USING (transaction_id)
