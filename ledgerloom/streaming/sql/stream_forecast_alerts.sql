-- The submissions above the gate once all readings are in.
-- uses: estimate_mape
SELECT * EXCLUDE (n_estimates) FROM estimate_mape WHERE mape > 0.08
