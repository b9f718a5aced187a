-- Every transaction's place by amount.
-- uses: stage_transactions
SELECT transaction_id, amount, row_number() OVER by_amount AS row_position,
       rank() OVER (ORDER BY amount) + (count(*) OVER (PARTITION BY amount) - 1) / 2 AS mid_rank,
       (ntile(100) OVER by_amount)::INT AS tile
FROM stage_transactions
WHERE amount IS NOT NULL
WINDOW by_amount AS (ORDER BY amount, transaction_id)
