-- A full rebuild of the customer dimension after all deliveries have landed.
-- uses: customer_dimension
-- with: landed_transactions = landing_append
SELECT * FROM customer_dimension
