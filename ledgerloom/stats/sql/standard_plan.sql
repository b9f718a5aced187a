-- The five standard tests, in the form of the analysis plan.
SELECT *, '0' AS first_group, '1' AS second_group, 0.05::DOUBLE AS alpha
FROM (VALUES (1, 'chi_square', 'merchant_category', 'default_flag'),
             (2, 'chi_square', 'channel', 'churn_flag'),
             (3, 'chi_square', 'ltv_segment', 'default_flag'),
             (4, 'mann_whitney_u', 'amount', 'default_flag'),
             (5, 'mann_whitney_u', 'amount', 'churn_flag')) tests(test_id, test_kind, value_column, group_column)
