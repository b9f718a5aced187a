-- The LTV mart: tenure cut into one to four epochs.
-- uses: customer_dimension, reporting_date
WITH epochs AS (
    SELECT *, least(4, greatest(1, customer_tenure_days // 90)) AS n, unnest(range(n)) AS i
    FROM customer_dimension),
dated AS (SELECT *, first_txn_date + (i * customer_tenure_days // n)::INT AS effective_date FROM epochs)
SELECT md5(customer_id || '|' || effective_date) AS surrogate_key,
       customer_id,
       if(i = n - 1, current_ltv_segment, ['STARTER', 'GROWTH', 'LOYAL'][i + 1]) AS ltv_segment,
       effective_date,
       lead(effective_date, 1, DATE '9999-12-31') OVER (PARTITION BY customer_id ORDER BY i) AS expiry_date,
       i = n - 1 AS is_current,
       (SELECT built_at FROM reporting_date) AS mart_updated_at
FROM dated
