-- One row per staged transaction and non-null label, as text.
-- uses: stage_transactions
UNPIVOT (SELECT * REPLACE (default_flag::VARCHAR AS default_flag, churn_flag::VARCHAR AS churn_flag)
         FROM stage_transactions)
ON merchant_category, channel, credit_tier, ltv_segment, default_flag, churn_flag
INTO NAME column_name VALUE label
