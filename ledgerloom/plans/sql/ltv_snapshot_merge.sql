-- The runs of each customer's quarter-end segments.
-- uses: ltv_history_observed
-- with: segment_sightings = quarter_end_segments
SELECT * FROM ltv_history_observed
