-- Each customer's reported segment on each day they transact.
-- uses: stage_transactions
SELECT customer_id, txn_date AS effective_date,
       first(ltv_segment ORDER BY ingested_at DESC NULLS LAST, transaction_id DESC) AS ltv_segment
FROM stage_transactions
WHERE ltv_segment IS NOT NULL
GROUP BY ALL
