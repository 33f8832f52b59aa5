-- uses: extract_green_feed, extract_yellow_feed, extract_fhv_feed
SELECT 'green' AS feed, * EXCLUDE (source_file) FROM extract_green_feed
UNION ALL BY NAME
SELECT 'yellow' AS feed, * EXCLUDE (source_file, congestion_surcharge) FROM extract_yellow_feed
UNION ALL BY NAME
SELECT 'fhv' AS feed, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
    vendorid AS dispatching_base_num, trip_type AS sr_flag,
    store_and_fwd_flag AS affiliated_base_number
FROM extract_fhv_feed
