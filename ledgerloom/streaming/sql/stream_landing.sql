-- What the stream must have landed in the end.
-- uses: accepted_deliveries
SELECT * FROM accepted_deliveries
