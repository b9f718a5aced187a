-- The day that stands for today in the nightly run.
SELECT DATE '2024-01-08' AS as_of, NULL::TIMESTAMP AS built_at
