-- uses: green_places
WITH kept AS (
    SELECT 'Green' AS service_type, * EXCLUDE (place)
    FROM green_places
    WHERE vendorid IS NOT NULL AND place = 1
    UNION ALL
    SELECT 'Yellow', *
    FROM yellow_history
    WHERE vendorid IS NOT NULL AND year(pickup_datetime) = 2020
),
typed AS (
    SELECT service_type, unique_row_id, filename, pickup_datetime, dropoff_datetime,
        store_and_fwd_flag,
        md5(concat(vendorid, '-', coalesce(
            CAST(pickup_datetime AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS tripid,
        CAST(floor(ifnull(CAST(
            COLUMNS('vendorid|ratecodeid|location_id|passenger_count|(payment|trip)_type')
            AS DOUBLE), 0)) AS INTEGER),
        CAST(nullif(CAST(COLUMNS('(amount|distance|extra|tax|fee|surcharge)$') AS VARCHAR), 'nan')
            AS DECIMAL(18, 6))
    FROM kept
)
SELECT tripid, unique_row_id, filename, vendorid, ratecodeid,
    pickup_location_id AS pickup_locationid, dropoff_location_id AS dropoff_locationid,
    pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance,
    trip_type, COLUMNS('(amount|extra|tax|fee|surcharge)$'), payment_type,
    IF(payment_type BETWEEN 1 AND 6,
        ['Credit card', 'Cash', 'No charge', 'Dispute', 'Unknown', 'Voided trip'][payment_type],
        'Empty') AS payment_type_description,
    service_type
FROM typed
