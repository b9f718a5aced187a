-- Transactions with several landed rows, and how those differ.
-- uses: cleaned_transactions
WITH marked AS (
    SELECT *,
           [customer_id, txn_date::VARCHAR, amount::VARCHAR, merchant_category, channel, credit_tier,
            default_flag::VARCHAR, churn_flag::VARCHAR, ltv_segment] AS content,
           ingested_at IS NOT DISTINCT FROM max(ingested_at) OVER (PARTITION BY transaction_id) AS is_latest
    FROM cleaned_transactions),
gathered AS (
    SELECT transaction_id, count(*) AS deliveries, list(DISTINCT content) AS contents,
           min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
           count(DISTINCT content) FILTER (is_latest) > 1 AS ambiguous
    FROM marked
    GROUP BY transaction_id
    HAVING deliveries > 1)
SELECT transaction_id, deliveries, len(contents) AS versions,
       coalesce(array_to_string(list_filter(
           ['customer_id', 'txn_date', 'amount', 'merchant_category', 'channel', 'credit_tier',
            'default_flag', 'churn_flag', 'ltv_segment'],
           lambda name, i: len([c FOR c IN contents IF c[i] IS DISTINCT FROM contents[1][i]]) > 0), ','), '')
           AS changed_columns,
       first_ingested_at, last_ingested_at, ambiguous
FROM gathered
