-- uses: stored_trips
WITH spelled AS (
    SELECT *, [
        regexp_replace(TRY_CAST(number::VARCHAR AS DECIMAL(38, 6))::VARCHAR, '\.?0+$', '')
        FOR number IN [fare_amount, trip_distance]
    ] AS plain
    FROM stored_trips
)
SELECT feed, filename, count(*) AS row_count,
    count(*) FILTER (unique_row_id IS NULL) AS missing,
    count(*) FILTER (unique_row_id <> md5(concat(vendorid, pickup_datetime, dropoff_datetime,
        pickup_location_id, dropoff_location_id, plain[1], plain[2]))) AS mismatched
FROM spelled
GROUP BY ALL
