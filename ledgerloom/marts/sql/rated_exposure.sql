-- Exposure rows with their rounded default rate and risk bucket.
-- uses: customer_exposure
SELECT *,
       coalesce(sign(defaults_last_90d)
           * ((20000::HUGEINT * abs(defaults_last_90d) + txns_last_90d) // nullif(2 * txns_last_90d, 0))
           / 1e4, 0) AS rolling_90d_default_rate,
       CASE WHEN rolling_90d_default_rate >= 0.15 OR lifetime_defaults >= 5 THEN 'CRITICAL'
            WHEN rolling_90d_default_rate >= 0.08 OR dominant_credit_tier IN ('SUBPRIME', 'DEEP_SUBPRIME')
                THEN 'HIGH'
            WHEN rolling_90d_default_rate >= 0.03 THEN 'MEDIUM'
            ELSE 'LOW' END AS risk_bucket
FROM customer_exposure
