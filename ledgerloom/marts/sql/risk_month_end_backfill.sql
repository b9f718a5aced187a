-- The risk mart at each month end.
-- uses: rated_exposure
-- with: customer_exposure = month_end_exposure
SELECT as_of, customer_id, dominant_credit_tier, txns_last_90d, rolling_90d_default_rate, lifetime_defaults,
       risk_bucket
FROM rated_exposure
