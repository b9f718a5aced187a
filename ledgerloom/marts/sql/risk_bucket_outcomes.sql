-- Later defaults by the risk bucket at the cutoff.
-- uses: risk_month_end_backfill, customer_outcomes
SELECT risk_bucket, count(*) AS customers, count(made) AS active_customers,
       count(*) FILTER (defaulted > 0) AS defaulted_customers,
       coalesce(sum(made), 0)::BIGINT AS transactions,
       coalesce(sum(defaulted), 0)::BIGINT AS defaulted_transactions,
       sum(defaulted) / sum(made) AS default_rate
FROM risk_month_end_backfill LEFT JOIN customer_outcomes USING (customer_id)
WHERE as_of = DATE '2023-09-30'
GROUP BY risk_bucket
