-- Each series' frequency, judged from every pair of neighbours, and its next 30 times.
-- uses: prepare_series
WITH spaced AS (SELECT *, lag(ds) OVER (PARTITION BY series_id ORDER BY ds) AS earlier FROM prepare_series),
axes AS (
    SELECT series_id, max(ds) AS last_ds, min(epoch_us(ds) - epoch_us(earlier)) AS gap,
           CASE WHEN count(*) < 3 THEN 'irregular'
                WHEN bool_and(earlier = date_trunc('month', earlier) AND ds = earlier + INTERVAL 1 MONTH)
                    THEN 'month_start'
                WHEN bool_and(earlier = last_day(earlier) AND ds = last_day(earlier + INTERVAL 1 DAY))
                    THEN 'month_end'
                WHEN count(DISTINCT epoch_us(ds) - epoch_us(earlier)) = 1 THEN 'fixed'
                WHEN bool_and(earlier = earlier::DATE AND isodow(earlier) <= 5
                              AND ds = earlier + to_days(if(isodow(earlier) = 5, 3, 1))) THEN 'business_day'
                ELSE 'irregular' END AS frequency,
           unnest(range(1, 31))::INT AS step
    FROM spaced
    GROUP BY series_id)
SELECT series_id, step,
       CASE frequency
           WHEN 'month_start' THEN last_ds + to_months(step)
           WHEN 'month_end' THEN last_day(last_ds + to_months(step))::TIMESTAMP
           WHEN 'fixed' THEN last_ds + to_microseconds(gap * step)
           WHEN 'business_day' THEN last_ds + to_days((step + (isodow(last_ds) - 1 + step) // 5 * 2)::INT)
           ELSE last_ds + to_days(step) END AS ds,
       frequency
FROM axes
