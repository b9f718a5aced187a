-- The landing table with all acceptable delivered rows.
-- uses: accepted_deliveries
SELECT * FROM landed_transactions UNION ALL SELECT * EXCLUDE (batch_date) FROM accepted_deliveries
