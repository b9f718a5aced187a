-- The day that stands for today, and the build time.
SELECT DATE '2023-12-31' AS as_of, TIMESTAMP '2024-01-01 00:00:00' AS built_at
