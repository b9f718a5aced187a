-- The 100 highest spenders of each risk bucket.
-- uses: default_risk_mart, churn_rfm_mart
SELECT risk_bucket,
       row_number() OVER (PARTITION BY risk_bucket ORDER BY total_spend DESC, customer_id)::INT AS spend_rank,
       customer_id, total_spend, rolling_90d_default_rate, churn_risk_label
FROM default_risk_mart JOIN churn_rfm_mart USING (customer_id)
WHERE total_spend IS NOT NULL
QUALIFY spend_rank <= 100
