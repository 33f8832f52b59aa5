-- The rows of all configured and accepted files as a history would store them.
-- uses: cleaned_trips
WITH configured AS (
    SELECT *, TRY_CAST(source_file[-14:-11] || source_file[-9:-8] AS INTEGER) AS period
    FROM cleaned_trips
    WHERE regexp_full_match(source_file,
            '(green_tripdata_(2019|2020)|yellow_tripdata_2020|fhv_tripdata_2019)'
            || '-(0[1-9]|1[0-2])\.csv\.gz')
        AND starts_with(source_file, feed)
),
rejected AS (
    SELECT source_file
    FROM configured, unnest([payment_type, trip_type]) AS codes(code)
    WHERE NOT regexp_full_match(code, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        OR NOT isfinite(TRY_CAST(code AS DOUBLE))
),
spelled AS (
    SELECT *, [
        regexp_replace(number::VARCHAR::DECIMAL(38, 6)::VARCHAR, '\.?0+$', '')
        FOR number IN [fare_amount, trip_distance, TRY_CAST(payment_type AS DOUBLE),
            TRY_CAST(trip_type AS DOUBLE)]
    ] AS plain
    FROM configured
    WHERE source_file NOT IN (SELECT source_file FROM rejected)
)
SELECT md5(concat(vendorid, pickup_datetime, dropoff_datetime, pickup_location_id,
        dropoff_location_id, plain[1], plain[2])) AS unique_row_id,
    concat(feed, '_', period % 100, 'data') AS filename,
    * EXCLUDE (source_file, plain) REPLACE (plain[3] AS payment_type, plain[4] AS trip_type)
FROM spelled
