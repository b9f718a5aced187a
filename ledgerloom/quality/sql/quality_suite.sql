-- The 31 standard rules.
-- uses: default_risk_mart, churn_rfm_mart, ltv_history_mart
WITH texts AS (
    SELECT 'landed_transactions' AS table_name, COLUMNS(*)::VARCHAR FROM landed_transactions
    UNION ALL BY NAME SELECT 'stage_transactions' AS table_name, COLUMNS(*)::VARCHAR FROM stage_transactions
    UNION ALL BY NAME SELECT 'customer_dimension' AS table_name, customer_id FROM customer_dimension
    UNION ALL BY NAME SELECT 'default_risk_mart' AS table_name, customer_id, risk_bucket FROM default_risk_mart
    UNION ALL BY NAME SELECT 'churn_rfm_mart' AS table_name, customer_id, churn_risk_label FROM churn_rfm_mart
    UNION ALL BY NAME SELECT 'ltv_history_mart' AS table_name, COLUMNS(*)::VARCHAR FROM ltv_history_mart),
counts AS (
    SELECT table_name, column_name, cell, count(*) AS n
    FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
    GROUP BY ALL),
expectations(table_name, column_name, rules, allowed) AS (VALUES
    ('landed_transactions', 'transaction_id', ['not_null', 'unique'], NULL),
    ('landed_transactions', 'customer_id', ['not_null'], NULL),
    ('landed_transactions', 'txn_date', ['not_null'], NULL),
    ('landed_transactions', 'amount', ['not_null', 'between'], NULL),
    ('landed_transactions', 'default_flag', ['accepted_values'], ['0', '1']),
    ('landed_transactions', 'churn_flag', ['accepted_values'], ['0', '1']),
    ('landed_transactions', 'ltv_segment', ['accepted_values'],
        ['STARTER', 'GROWTH', 'LOYAL', 'CHAMPION', 'CHURNED']),
    ('stage_transactions', 'transaction_id', ['not_null', 'unique'], NULL),
    ('stage_transactions', 'customer_id', ['not_null'], NULL),
    ('stage_transactions', 'txn_date', ['not_null'], NULL),
    ('stage_transactions', 'amount', ['not_null'], NULL),
    ('customer_dimension', 'customer_id', ['not_null', 'unique'], NULL),
    ('default_risk_mart', 'customer_id', ['not_null', 'unique'], NULL),
    ('default_risk_mart', 'risk_bucket', ['not_null', 'accepted_values'], ['LOW', 'MEDIUM', 'HIGH', 'CRITICAL']),
    ('churn_rfm_mart', 'customer_id', ['not_null', 'unique'], NULL),
    ('churn_rfm_mart', 'churn_risk_label', ['not_null', 'accepted_values'],
        ['VERY_LOW', 'LOW', 'MEDIUM', 'HIGH', 'VERY_HIGH']),
    ('ltv_history_mart', 'surrogate_key', ['not_null', 'unique'], NULL),
    ('ltv_history_mart', 'customer_id', ['not_null'], NULL),
    ('ltv_history_mart', 'ltv_segment', ['not_null', 'accepted_values'],
        ['STARTER', 'GROWTH', 'LOYAL', 'CHAMPION', 'CHURNED']),
    ('ltv_history_mart', 'is_current', ['not_null', 'accepted_values'], ['true', 'false']))
SELECT table_name, column_name, rule,
       sum(CASE rule WHEN 'not_null' THEN if(cell IS NULL, coalesce(n, 0), 0)
                     WHEN 'unique' THEN if(cell IS NOT NULL AND n > 1, 1, 0)
                     WHEN 'accepted_values' THEN if(NOT list_contains(allowed, cell), 1, 0)
                     ELSE if(TRY_CAST(cell AS DOUBLE) NOT BETWEEN 0 AND 1000000, n, 0) END)::BIGINT AS failures,
       failures = 0 AS passed
FROM (SELECT *, unnest(rules) AS rule FROM expectations) LEFT JOIN counts USING (table_name, column_name)
GROUP BY table_name, column_name, rule
