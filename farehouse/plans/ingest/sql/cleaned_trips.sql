-- The cleaned lines of all feeds, in the columns of a green trip.
-- uses: raw_trips
SELECT feed, source_file, vendorid, pickup_datetime, dropoff_datetime, store_and_fwd_flag,
    ratecodeid, pickup_location_id, dropoff_location_id, passenger_count, trip_distance,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge,
    total_amount, payment_type, trip_type, congestion_surcharge
FROM (
    SELECT feed, source_file,
        CASE WHEN COLUMNS('(id|flag|type)$') NOT IN ('', 'N', 'nan', 'NaT', 'NULL', 'NA', 'N/A')
            THEN COLUMNS('(id|flag|type)$') END,
        CASE WHEN regexp_full_match(COLUMNS('datetime$'), '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                AND COLUMNS('datetime$') >= '0001'
            THEN try_strptime(COLUMNS('datetime$'), '%Y-%m-%d %H:%M:%S') END,
        CASE WHEN regexp_full_match(COLUMNS('(ount|distance|extra|tax|fee|surcharge)$'),
                    ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(
                    TRY_CAST(COLUMNS('(ount|distance|extra|tax|fee|surcharge)$') AS DOUBLE))
            THEN TRY_CAST(COLUMNS('(ount|distance|extra|tax|fee|surcharge)$') AS DOUBLE) END
    FROM raw_trips
)
