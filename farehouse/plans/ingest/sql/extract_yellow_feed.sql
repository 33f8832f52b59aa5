-- uses: cleaned_trips
SELECT source_file, vendorid, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
    ratecodeid, store_and_fwd_flag, pickup_location_id, dropoff_location_id, payment_type,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
    congestion_surcharge
FROM cleaned_trips
WHERE feed = 'yellow'
