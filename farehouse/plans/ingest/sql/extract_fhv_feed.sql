-- uses: cleaned_trips
SELECT source_file, vendorid, pickup_datetime, dropoff_datetime, pickup_location_id,
    dropoff_location_id, trip_type, store_and_fwd_flag
FROM cleaned_trips
WHERE feed = 'fhv'
