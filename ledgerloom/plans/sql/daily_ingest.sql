-- The ingest report.
-- uses: gated_deliveries
WITH batches AS (SELECT * FROM row_count_gate WHERE row_count > 0),
landing AS (FROM landed_transactions UNION ALL BY NAME FROM gated_deliveries)
SELECT b.batch_date, row_count AS delivered_rows, passed,
       count(*) FILTER (l.batch_date = b.batch_date) AS loaded_rows,
       if(passed, row_count - loaded_rows, 0) AS rejected_rows,
       count(transaction_id) AS landing_rows,
       count(DISTINCT lower(trim(transaction_id, ' '))) AS staged_rows
FROM batches b LEFT JOIN landing l ON l.batch_date IS NULL OR l.batch_date <= b.batch_date
GROUP BY b.batch_date, row_count, passed
