-- The landing table after the daily ingest.
-- uses: ingest_restart
SELECT * FROM landed_transactions UNION ALL SELECT * FROM ingest_restart
