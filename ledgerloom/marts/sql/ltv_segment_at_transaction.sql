-- Every transaction with the mart row valid on its date.
-- uses: ltv_history_mart
SELECT t.transaction_id, t.customer_id, t.txn_date, h.surrogate_key, h.ltv_segment AS history_segment,
       t.ltv_segment AS reported_segment, h.ltv_segment IS NOT DISTINCT FROM t.ltv_segment AS agrees
FROM stage_transactions t
ASOF JOIN ltv_history_mart h ON h.customer_id = t.customer_id AND t.txn_date >= h.effective_date
