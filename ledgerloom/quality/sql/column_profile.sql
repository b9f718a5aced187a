-- Nulls, distinct values and the commonest value's rows for each landing column.
WITH texts AS (
    SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (if(amount = 0, 0, amount) AS amount) FROM landed_transactions)),
counts AS (
    SELECT column_name, cell, count(*) AS n
    FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(max(n) FILTER (cell IS NULL), 0) AS null_count,
       count(cell) AS distinct_count, coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM (SELECT column_name FROM (DESCRIBE landed_transactions)) LEFT JOIN counts USING (column_name)
GROUP BY column_name
