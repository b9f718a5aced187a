-- The unrounded Mann-Whitney result of each test, from the rank sum of its first group.
-- The exact tail expands a Gaussian binomial; the normal one uses the incomplete gamma series.
-- uses: amount_samples
WITH RECURSIVE ranked AS (
    SELECT *, count(*) OVER (PARTITION BY test, amount) AS t,
           rank() OVER (PARTITION BY test ORDER BY amount) + (t - 1) / 2 AS mid_rank
    FROM amount_samples
    WHERE amount IS NOT NULL),
sums AS (
    SELECT test, count(*) AS n, count(*) FILTER (in_first) AS n0, n - n0 AS n1, sum(t * t - 1) AS ties,
           sum(mid_rank) FILTER (in_first) - n0 * (n0 + 1) / 2 AS u,
           pow(greatest(abs(u - n0 * n1 / 2) - 0.5, 0), 2)
               / nullif(n0 * n1 / 12 * (n + 1 - ties / (n * (n - 1))), 0) AS z2,
           if(ties = 0 AND least(n0, n1) <= 8 AND n0 * n1 <= 100000, least(n0, n1), NULL) AS small,
           greatest(n0, n1) AS large
    FROM ranked
    GROUP BY test
    HAVING n0 > 0 AND n1 > 0),
expansion(small, large, i, ways) AS (
    SELECT DISTINCT small, large, 1, [(k = 0)::HUGEINT FOR k IN range(small * large + 1)]
    FROM sums
    WHERE small IS NOT NULL
    UNION ALL
    SELECT small, large, i + 1,
           [list_sum([ways[j + 1] - if(j >= large + i, ways[j + 1 - large - i], 0) FOR j IN range(k, -1, -i)])
            FOR k IN range(len(ways))]
    FROM expansion
    WHERE i <= small)
SELECT test, n, n0, n1, u AS statistic, 1 - 2 * u / (n0 * n1) AS effect_size,
       CASE WHEN ways IS NOT NULL
                THEN least(1, 2 * list_sum(ways[:least(u, n0 * n1 - u)::BIGINT + 1]) / list_sum(ways))
            WHEN z2 > 0
                THEN greatest(0, 1 - list_sum([exp(-z2 / 2 + (j + 0.5) * ln(z2 / 2) - lgamma(j + 1.5))
                                               FOR j IN range(z2::BIGINT + 200)]))
            ELSE 1 END AS p_value
FROM sums LEFT JOIN (FROM expansion WHERE i > small) USING (small, large)
