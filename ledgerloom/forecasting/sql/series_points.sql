-- The reading that counts for each series and time, numbered in time order.
WITH winners AS (
    SELECT series_id, ds, if(isfinite(y), y, NULL) AS reading
    FROM demand_series
    WHERE ds IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series_id, ds ORDER BY ingested_at DESC NULLS LAST, reading) = 1)
SELECT series_id, ds, reading AS y, row_number() OVER (PARTITION BY series_id ORDER BY ds) AS place FROM winners
