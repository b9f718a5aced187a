-- The acceptable delivered rows in the landing table's types, with their batch.
-- uses: inspected_deliveries
SELECT * EXCLUDE (faulty_columns) REPLACE (
    txn_date::DATE AS txn_date,
    default_flag::INT AS default_flag,
    churn_flag::INT AS churn_flag,
    coalesce(ingested_at, batch_date + TIME '23:59:59') AS ingested_at)
FROM inspected_deliveries
WHERE faulty_columns = ''
