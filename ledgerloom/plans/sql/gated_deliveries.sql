-- The acceptable rows of the batches that pass the row-count gate.
-- uses: accepted_deliveries, row_count_gate
SELECT * FROM accepted_deliveries WHERE batch_date IN (SELECT batch_date FROM row_count_gate WHERE passed)
