-- The hand-kept rules, evaluated on the delivered rows.
WITH texts AS (
    SELECT COLUMNS(*)::VARCHAR
    FROM (SELECT * REPLACE (if(amount = 0, 0, amount) AS amount) FROM incoming_transactions)),
counts AS (
    SELECT column_name, cell, TRY_CAST(cell AS DOUBLE) AS number, count(*) AS n
    FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
    UNION ALL
    SELECT column_name, NULL, NULL, 0 FROM (DESCRIBE incoming_transactions)),
results AS (
    SELECT rule_id, sum(CASE
        WHEN n IS NULL THEN NULL
        WHEN rule_kind = 'not_null' THEN if(cell IS NULL, n, 0)
        WHEN rule_kind = 'unique' THEN if(cell IS NOT NULL AND n > 1, 1, 0)
        WHEN rule_kind = 'accepted_values' AND accepted IS NOT NULL
                AND column_name NOT IN ('batch_date', 'txn_date', 'amount', 'ingested_at')
            THEN if(NOT list_contains(accepted, cell), 1, 0)
        WHEN rule_kind = 'between' AND column_name IN ('amount', 'default_flag', 'churn_flag')
            THEN if(isnan(number) OR number < nullif(min_value, 'NaN') OR number > max_value, n, 0)
        END)::BIGINT AS failures
    FROM quality_rules LEFT JOIN counts USING (column_name)
    GROUP BY rule_id)
SELECT rule_id, CASE WHEN failures = 0 THEN 'passed' WHEN failures > 0 THEN 'failed' ELSE 'invalid' END AS status,
       failures
FROM results
