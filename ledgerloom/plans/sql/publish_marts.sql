-- Each customer's headline figures from all models.
-- uses: default_risk_mart, churn_rfm_mart, ltv_history_mart
WITH history AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id)::INT AS history_rows
    FROM ltv_history_mart
    QUALIFY is_current)
SELECT customer_id, total_transactions, c.total_spend, rolling_90d_default_rate, risk_bucket,
       rfm_composite_score, churn_risk_label, history_rows, ltv_segment AS current_ltv_segment,
       effective_date AS current_since
FROM customer_dimension c
JOIN default_risk_mart USING (customer_id)
JOIN churn_rfm_mart USING (customer_id)
JOIN history USING (customer_id)
