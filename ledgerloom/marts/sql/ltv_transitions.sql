-- Moves between neighbouring rows of the observed history.
-- uses: ltv_history_observed
SELECT a.ltv_segment AS from_segment, b.ltv_segment AS to_segment,
       count(*) AS moves,
       count(DISTINCT a.customer_id) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY a.ltv_segment) AS share,
       avg(a.expiry_date - a.effective_date) AS mean_days,
       b.ltv_segment = 'CHURNED' OR [a.ltv_segment, b.ltv_segment]
           IN (['STARTER', 'GROWTH'], ['GROWTH', 'LOYAL'], ['LOYAL', 'CHAMPION']) AS on_path
FROM ltv_history_observed a
JOIN ltv_history_observed b ON b.customer_id = a.customer_id AND b.effective_date = a.expiry_date
WHERE NOT a.is_current
GROUP BY a.ltv_segment, b.ltv_segment
