-- One row per customer.
-- uses: stage_transactions
WITH dominant AS (
    SELECT customer_id, credit_tier AS tier
    FROM stage_transactions
    WHERE credit_tier IS NOT NULL
    GROUP BY customer_id, credit_tier
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, credit_tier) = 1)
SELECT customer_id,
       min(txn_date) AS first_txn_date,
       max(txn_date) AS last_txn_date,
       count(*) AS total_transactions,
       sum(amount)::DECIMAL(28, 2) AS total_spend,
       ((sign(sum(amount)) * (((abs(sum(amount)) * 200)::HUGEINT + count(amount)) // (2 * count(amount))))
           * 0.01)::DECIMAL(18, 2) AS avg_transaction_amount,
       any_value(tier) AS dominant_credit_tier,
       first(ltv_segment ORDER BY ingested_at DESC NULLS LAST, txn_date DESC, transaction_id DESC)
           AS current_ltv_segment,
       sum(default_flag)::BIGINT AS lifetime_defaults,
       max(churn_flag) AS ever_churned,
       (max(txn_date) - min(txn_date))::INT AS customer_tenure_days,
       min(ingested_at) AS first_ingested_at
FROM stage_transactions LEFT JOIN dominant USING (customer_id)
GROUP BY customer_id
