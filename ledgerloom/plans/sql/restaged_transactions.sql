-- A full rebuild of staging after all deliveries have landed.
-- uses: stage_transactions
-- with: landed_transactions = landing_append
SELECT * FROM stage_transactions
