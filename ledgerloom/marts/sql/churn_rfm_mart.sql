-- The churn mart.
-- uses: rfm_quintiles
SELECT customer_id, days_since_last_txn, total_transactions AS frequency, total_spend AS monetary,
       6 - r AS recency_score, f AS frequency_score, m AS monetary_score,
       6 - r + f + m AS rfm_composite_score,
       ntile(5) OVER (ORDER BY r - f - m, customer_id)::INT AS churn_risk_quintile,
       ['VERY_LOW', 'LOW', 'MEDIUM', 'HIGH', 'VERY_HIGH'][churn_risk_quintile] AS churn_risk_label,
       ever_churned, current_ltv_segment, (SELECT built_at FROM reporting_date) AS mart_updated_at
FROM rfm_quintiles
