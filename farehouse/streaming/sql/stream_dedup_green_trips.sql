-- The survivors when all lines arrive in one batch. Across batches the first to arrive survives.
-- uses: extract_green_feed
SELECT vendorid, pickup_datetime,
    md5(concat(vendorid, '-', coalesce(
        CAST(pickup_datetime AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS tripid,
    dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount, total_amount
FROM extract_green_feed
WHERE vendorid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY vendorid, pickup_datetime
    ORDER BY dropoff_datetime NULLS FIRST, pickup_location_id NULLS FIRST,
        dropoff_location_id NULLS FIRST, fare_amount NULLS FIRST, total_amount NULLS FIRST) = 1
