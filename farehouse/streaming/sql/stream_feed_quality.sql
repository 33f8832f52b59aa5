-- uses: extract_yellow_feed, zone_dimension
WITH codes AS (
    SELECT source_file, vendorid, pickup_datetime,
        floor(TRY_CAST(ifnull(COLUMNS('location_id|payment_type'), '0') AS DOUBLE))
    FROM extract_yellow_feed
),
faults AS (
    SELECT source_file, vendorid IS NULL AS no_vendor, pickup_datetime IS NULL AS no_pickup_time,
        (pickup_location_id IN (SELECT locationid FROM zone_dimension)
            AND dropoff_location_id IN (SELECT locationid FROM zone_dimension)
        ) IS NOT TRUE AS unlisted_location,
        (payment_type BETWEEN 1 AND 5) IS NOT TRUE AS bad_payment
    FROM codes
)
SELECT source_file, count(*) AS row_count,
    count(*) FILTER (no_vendor) AS no_vendor,
    count(*) FILTER (no_pickup_time) AS no_pickup_time,
    count(*) FILTER (unlisted_location) AS unlisted_location,
    count(*) FILTER (bad_payment) AS bad_payment,
    count(*) FILTER (no_vendor OR no_pickup_time OR unlisted_location OR bad_payment)
        AS flagged_rows
FROM faults
GROUP BY source_file
