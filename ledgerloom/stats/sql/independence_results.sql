-- The unrounded chi-square result of each test, summed over its full table of cells.
-- The p-value comes from the series of the lower incomplete gamma function.
-- uses: label_pairs
WITH cells AS (SELECT test, a, b, count(*) AS observed FROM label_pairs GROUP BY ALL),
shapes AS (
    SELECT test, count(*) AS n, count(DISTINCT a) AS r, count(DISTINCT b) AS k, ((r - 1) * (k - 1))::INT AS dof
    FROM label_pairs
    GROUP BY test),
grid AS (
    SELECT *, row_total * column_total / n AS expected, abs(coalesce(observed, 0) - expected) AS deviation
    FROM shapes
    JOIN (SELECT test, a, count(*) AS row_total FROM label_pairs GROUP BY ALL) USING (test)
    JOIN (SELECT test, b, count(*) AS column_total FROM label_pairs GROUP BY ALL) USING (test)
    LEFT JOIN cells USING (test, a, b)),
sums AS (
    SELECT test, n, r, k, dof, sum(pow(greatest(deviation - if(dof = 1, 0.5, 0), 0), 2) / expected) AS statistic
    FROM grid
    GROUP BY ALL)
SELECT test, n, statistic, dof,
       if(statistic = 0, 1, greatest(0, 1 - list_sum([
           exp(-statistic / 2 + (dof / 2 + j) * ln(statistic / 2) - lgamma(dof / 2 + j + 1))
           FOR j IN range(statistic::BIGINT + 200)]))) AS p_value,
       if(dof > 0, sqrt(statistic / (n * (least(r, k) - 1))), NULL) AS effect_size
FROM sums
