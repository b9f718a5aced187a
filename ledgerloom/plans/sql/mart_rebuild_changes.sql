-- The mart rows that the nightly run inserts, updates or deletes.
-- uses: mart_cells, rebuilt_mart_cells
SELECT mart, row_key, customer_id,
       CASE WHEN count(b.name) = 0 THEN 'inserted' WHEN count(a.name) = 0 THEN 'deleted' ELSE 'updated' END
           AS change_type,
       coalesce(list(a.name ORDER BY place) FILTER (a.name = b.name), []) AS changed_columns
FROM mart_cells b FULL JOIN rebuilt_mart_cells a USING (mart, row_key, customer_id, place)
WHERE a.name IS NULL OR b.name IS NULL OR a.cell IS DISTINCT FROM b.cell
GROUP BY ALL
