-- Both churn labels of each customer at the validation cutoff.
-- uses: churn_rfm_mart, churn_rfm_best_scores_high
-- with: stage_transactions = transactions_to_cutoff
SELECT 'mart' AS scoring, customer_id, churn_risk_label FROM churn_rfm_mart
UNION ALL
SELECT 'best_high', customer_id, churn_risk_label FROM churn_rfm_best_scores_high
