-- The rebuilt staged transactions against the earlier ones.
-- uses: stage_transactions, restaged_transactions
SELECT fresh.*,
       CASE WHEN stored.transaction_id IS NULL THEN 'inserted'
            WHEN stored IS DISTINCT FROM fresh THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM restaged_transactions fresh
LEFT JOIN stage_transactions stored ON stored.transaction_id = fresh.transaction_id
