-- Spend and recent defaults by tier and bucket, with all subtotals.
-- uses: default_risk_mart
WITH totals AS (
    SELECT coalesce(tier, 'all') AS credit_tier, coalesce(bucket, 'all') AS risk_bucket,
           count(*) AS customers, sum(total_spend) AS total_spend,
           coalesce(sum(txns_last_90d), 0)::BIGINT AS txns_last_90d,
           coalesce(sum(defaults_last_90d), 0)::BIGINT AS defaults_last_90d
    FROM (SELECT *, coalesce(dominant_credit_tier, 'unknown') AS tier, risk_bucket AS bucket
          FROM default_risk_mart)
    GROUP BY CUBE (tier, bucket))
SELECT *, coalesce(sign(defaults_last_90d)
           * ((20000::HUGEINT * abs(defaults_last_90d) + txns_last_90d) // nullif(2 * txns_last_90d, 0))
           / 1e4, 0) AS default_rate
FROM totals
