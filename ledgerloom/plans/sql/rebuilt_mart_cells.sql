-- The marts' values after the nightly run.
-- uses: mart_cells
-- with: landed_transactions = landing_after_ingest, reporting_date = nightly_date
SELECT * FROM mart_cells
