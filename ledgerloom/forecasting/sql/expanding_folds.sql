-- Up to five expanding folds per series.
-- uses: series_points
WITH sized AS (
    SELECT series_id, count(*) AS n, greatest(60, n // 6) AS min_train, unnest(range(1, 6))::INT AS fold
    FROM series_points
    GROUP BY series_id),
folds AS (SELECT *, min_train + (fold - 1) * greatest(1, (n - min_train - 30) // 4) AS train_size FROM sized)
SELECT series_id, fold, train_size, 30 AS test_size,
       max(ds) FILTER (place = train_size) AS train_end,
       max(ds) FILTER (place = train_size + 1) AS test_start,
       max(ds) FILTER (place = train_size + 30) AS test_end
FROM folds JOIN series_points USING (series_id)
WHERE train_size + 30 <= n
GROUP BY series_id, fold, train_size
