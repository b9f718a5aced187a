-- Every value of the three marts but the build time, as text, with its row and its column's place.
-- uses: default_risk_mart, churn_rfm_mart, ltv_history_mart
WITH marts(mart, row_key, customer_id, content) AS (
    SELECT 'default_risk_mart', customer_id, customer_id, to_json(m) FROM default_risk_mart m
    UNION ALL SELECT 'churn_rfm_mart', customer_id, customer_id, to_json(m) FROM churn_rfm_mart m
    UNION ALL SELECT 'ltv_history_mart', surrogate_key, customer_id, to_json(m) FROM ltv_history_mart m),
named AS (SELECT *, unnest(json_keys(content)) AS name, generate_subscripts(json_keys(content), 1) AS place FROM marts)
SELECT mart, row_key, customer_id, name, place, json_extract_string(content, name) AS cell
FROM named
WHERE name != 'mart_updated_at'
