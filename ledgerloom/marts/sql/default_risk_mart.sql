-- The default-risk mart.
-- uses: rated_exposure
SELECT customer_id, dominant_credit_tier, txns_last_90d, defaults_last_90d, rolling_90d_default_rate,
       lifetime_defaults, risk_bucket, customer_tenure_days, total_spend,
       last_txn_date AS most_recent_txn_date, (SELECT built_at FROM reporting_date) AS mart_updated_at
FROM rated_exposure
