-- Moves between risk buckets from each month end to the next.
-- uses: risk_month_end_backfill
WITH moves AS (
    SELECT b.as_of, coalesce(a.risk_bucket, 'NEW') AS from_bucket, b.risk_bucket AS to_bucket,
           count(*) AS customers
    FROM risk_month_end_backfill b
    LEFT JOIN risk_month_end_backfill a
        ON a.customer_id = b.customer_id AND a.as_of = date_trunc('month', b.as_of)::DATE - 1
    GROUP BY ALL)
SELECT *, customers / sum(customers) OVER (PARTITION BY as_of, from_bucket) AS share FROM moves
