-- The delivered rows that the landing table cannot take.
-- uses: inspected_deliveries
SELECT * FROM inspected_deliveries WHERE faulty_columns <> ''
