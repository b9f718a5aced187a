-- Later silence and churn flags by the label at the cutoff.
-- uses: labels_at_cutoff, customer_outcomes
WITH followed AS (FROM labels_at_cutoff LEFT JOIN customer_outcomes USING (customer_id))
SELECT scoring, churn_risk_label, count(*) AS customers, count(*) FILTER (made IS NULL) AS silent_customers,
       count(*) FILTER (flagged) AS flagged_customers, silent_customers / customers AS silent_rate,
       silent_rate / (SELECT nullif(avg((made IS NULL)::INT), 0) FROM followed) AS lift
FROM followed
GROUP BY scoring, churn_risk_label
