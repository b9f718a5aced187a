-- Each calendar day's delivered rows against both minimums.
WITH days AS (
    SELECT unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY))::DATE AS day
    FROM incoming_transactions)
SELECT day AS batch_date, count(i.batch_date) AS row_count, row_count >= 20 AS passed,
       row_count >= 500000 AS passed_default
FROM days LEFT JOIN incoming_transactions i ON i.batch_date = day
GROUP BY day
