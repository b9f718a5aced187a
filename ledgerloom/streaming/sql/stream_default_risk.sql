-- The stream must end with the batch result.
-- uses: default_risk_mart
SELECT * EXCLUDE (mart_updated_at) FROM default_risk_mart
