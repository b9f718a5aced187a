-- Where each mart says that each customer now stands.
-- uses: default_risk_mart, churn_rfm_mart, ltv_history_mart
SELECT 'default_risk_mart' AS mart, customer_id, risk_bucket AS label FROM default_risk_mart
UNION ALL SELECT 'churn_rfm_mart', customer_id, churn_risk_label FROM churn_rfm_mart
UNION ALL SELECT 'ltv_history_mart', customer_id, ltv_segment FROM ltv_history_mart WHERE is_current
