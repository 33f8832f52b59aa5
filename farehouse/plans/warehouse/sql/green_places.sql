-- Green rows, numbered within their vendor and pickup time. Staging keeps the first.
SELECT *, row_number() OVER (
    PARTITION BY vendorid, pickup_datetime
    ORDER BY unique_row_id NULLS FIRST, filename NULLS FIRST, dropoff_datetime NULLS FIRST,
        store_and_fwd_flag NULLS FIRST, ratecodeid NULLS FIRST, pickup_location_id NULLS FIRST,
        dropoff_location_id NULLS FIRST, passenger_count NULLS FIRST, trip_distance NULLS FIRST,
        fare_amount NULLS FIRST, extra NULLS FIRST, mta_tax NULLS FIRST, tip_amount NULLS FIRST,
        tolls_amount NULLS FIRST, ehail_fee NULLS FIRST, improvement_surcharge NULLS FIRST,
        total_amount NULLS FIRST, payment_type NULLS FIRST, trip_type NULLS FIRST,
        congestion_surcharge NULLS FIRST
) AS place
FROM green_history
