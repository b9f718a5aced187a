-- Staging after all deliveries have landed, beside the risk mart from before.
-- uses: restaged_transactions, rebuilt_customers, default_risk_mart
WITH activity AS (
    SELECT customer_id, count(*) AS transactions, max(ingested_at) AS last_ingested_at
    FROM restaged_transactions
    GROUP BY ALL)
SELECT customer_id, coalesce(transactions, 0) AS transactions, last_ingested_at,
       live.total_spend, live.lifetime_defaults,
       mart.total_spend AS mart_total_spend, mart.lifetime_defaults AS mart_lifetime_defaults,
       CASE WHEN mart.customer_id IS NULL THEN 'missing'
            WHEN live.customer_id IS NULL THEN 'orphaned'
            WHEN live.total_spend IS DISTINCT FROM mart.total_spend
                 OR live.lifetime_defaults IS DISTINCT FROM mart.lifetime_defaults THEN 'stale'
            ELSE 'matching' END AS mart_state
FROM activity JOIN rebuilt_customers AS live USING (customer_id) FULL JOIN default_risk_mart AS mart USING (customer_id)
