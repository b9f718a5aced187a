-- Customers by risk bucket and churn label after the nightly run.
-- uses: publish_marts
-- with: landed_transactions = landing_after_ingest, reporting_date = nightly_date
SELECT risk_bucket, churn_risk_label, count(*) AS customers, sum(total_transactions)::BIGINT AS transactions,
       sum(total_spend) AS total_spend, sum(history_rows)::BIGINT AS history_rows
FROM publish_marts
GROUP BY ALL
