-- What one undisturbed ingest lands in an empty table.
-- uses: gated_deliveries
SELECT * EXCLUDE (batch_date) FROM gated_deliveries
