-- Each label with its side, for a test per batch and column.
-- uses: drift_sides
SELECT {'batch_date': batch_date, 'column_name': column_name} AS test, a, in_first AS b
FROM drift_sides UNPIVOT (a FOR column_name IN (channel, credit_tier, merchant_category))
