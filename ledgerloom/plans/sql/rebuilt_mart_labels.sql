-- The marts' labels after the nightly run.
-- uses: mart_labels
-- with: landed_transactions = landing_after_ingest, reporting_date = nightly_date
SELECT * FROM mart_labels
