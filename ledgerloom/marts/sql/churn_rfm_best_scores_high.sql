-- Churn scores with 5 as the best score in all three orders.
-- uses: rfm_quintiles
SELECT customer_id, 6 - r AS recency_score, 6 - f AS frequency_score, 6 - m AS monetary_score,
       18 - r - f - m AS rfm_composite_score,
       ntile(5) OVER (ORDER BY r + f + m, customer_id)::INT AS churn_risk_quintile,
       ['VERY_LOW', 'LOW', 'MEDIUM', 'HIGH', 'VERY_HIGH'][churn_risk_quintile] AS churn_risk_label
FROM rfm_quintiles
