-- Merchant category against the default flag, empty cells included.
-- uses: stage_transactions
WITH used AS (FROM stage_transactions WHERE merchant_category IS NOT NULL),
categories AS (
    SELECT merchant_category, count(*) AS row_total,
           row_number() OVER (ORDER BY merchant_category) AS row_position,
           unnest((SELECT list(DISTINCT default_flag) FROM used)) AS default_flag
    FROM used
    GROUP BY merchant_category)
SELECT merchant_category, default_flag, coalesce(n, 0) AS observed, row_total, column_total,
       row_total * column_total / (SELECT count(*) FROM used) AS expected, row_position
FROM categories
JOIN (SELECT default_flag, count(*) AS column_total FROM used GROUP BY ALL) USING (default_flag)
LEFT JOIN (SELECT merchant_category, default_flag, count(*) AS n FROM used GROUP BY ALL)
    USING (merchant_category, default_flag)
