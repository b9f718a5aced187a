-- One row per unbroken run of sightings with the same segment.
-- uses: segment_sightings
WITH starts AS (
    FROM segment_sightings
    QUALIFY lag([ltv_segment]) OVER (PARTITION BY customer_id ORDER BY effective_date)
        IS DISTINCT FROM [ltv_segment])
SELECT md5(customer_id || '|' || effective_date) AS surrogate_key, customer_id, ltv_segment, effective_date,
       lead(effective_date, 1, DATE '9999-12-31') OVER in_time AS expiry_date,
       lead(effective_date) OVER in_time IS NULL AS is_current
FROM starts
WINDOW in_time AS (PARTITION BY customer_id ORDER BY effective_date)
