-- uses: extract_fhv_feed
WITH pickups AS (
    SELECT upper(trim(vendorid, ' ')) AS base, pickup_datetime
    FROM extract_fhv_feed
    WHERE regexp_full_match(vendorid, ' *[A-Za-z]\d+ *') AND pickup_datetime IS NOT NULL
),
pauses AS (
    SELECT *, pickup_datetime - INTERVAL 30 MINUTES
        > lag(pickup_datetime) OVER (PARTITION BY base ORDER BY pickup_datetime) AS after_pause
    FROM pickups
),
numbered AS (
    SELECT *,
        count(*) FILTER (after_pause) OVER (PARTITION BY base ORDER BY pickup_datetime) AS spell
    FROM pauses
)
SELECT base, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup,
    count(*) AS trips
FROM numbered
GROUP BY base, spell
