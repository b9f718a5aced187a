-- The customers that the nightly build leaves out of a mart, loses or labels anew, against the limits.
-- uses: mart_labels, rebuilt_mart_labels
WITH marts(mart) AS (VALUES ('default_risk_mart'), ('churn_rfm_mart'), ('ltv_history_mart')),
limits(check_name, max_share) AS (VALUES ('missing', 0::DOUBLE), ('lost', 0.01), ('relabelled', 0.5)),
cases(mart, check_name, hit) AS (
    SELECT mart, 'missing', a.customer_id IS NULL
    FROM (SELECT DISTINCT m.mart, r.customer_id FROM marts m, rebuilt_mart_labels r) everyone
    LEFT JOIN rebuilt_mart_labels a USING (mart, customer_id)
    UNION ALL SELECT mart, 'lost', a.customer_id IS NULL
    FROM mart_labels b LEFT JOIN rebuilt_mart_labels a USING (mart, customer_id)
    UNION ALL SELECT mart, 'relabelled', a.label IS DISTINCT FROM b.label
    FROM mart_labels b JOIN rebuilt_mart_labels a USING (mart, customer_id)),
counted AS (
    SELECT mart, check_name, count(hit) AS customers, count(*) FILTER (hit) AS affected, max_share
    FROM marts CROSS JOIN limits LEFT JOIN cases USING (mart, check_name)
    GROUP BY ALL)
SELECT *, affected / nullif(customers, 0) AS share, coalesce(share <= max_share, true) AS passed FROM counted
