-- Each amount with its side, for a test per batch.
-- uses: drift_sides
SELECT {'batch_date': batch_date, 'column_name': 'amount'} AS test, amount, in_first FROM drift_sides
