-- Each amount with its side, for the rank tests of the analysis plan.
-- uses: transaction_labels
SELECT test_id AS test, amount, label = coalesce(first_group, '0') AS in_first
FROM analysis_plan JOIN transaction_labels ON column_name = group_column
WHERE test_kind = 'mann_whitney_u' AND value_column = 'amount'
  AND label IN (coalesce(first_group, '0'), coalesce(second_group, '1'))
