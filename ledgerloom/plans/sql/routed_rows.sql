-- The history and every delivered row, with the fate of those that the ingest does not land.
-- uses: gated_deliveries, inspected_deliveries, row_count_gate
SELECT * FROM landed_transactions
UNION ALL BY NAME
SELECT * FROM gated_deliveries
UNION ALL BY NAME
SELECT batch_date, amount, if(passed, 'rejected', 'held_back') AS turned_away
FROM inspected_deliveries JOIN row_count_gate USING (batch_date)
WHERE NOT passed OR faulty_columns <> ''
