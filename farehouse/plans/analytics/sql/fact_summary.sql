-- uses: timed_trips
SELECT pickup_month, service_type, pickup_borough, pickup_zone, payment_type_description,
    count(*) AS trips, CAST(sum(total_amount) AS DOUBLE) AS revenue,
    CAST(sum(tip_amount) AS DOUBLE) AS tips,
    CAST(sum(fare_amount) AS DOUBLE) AS fare_sum, count(fare_amount) AS fare_count,
    CAST(sum(trip_distance) AS DOUBLE) AS distance_sum, count(trip_distance) AS distance_count
FROM timed_trips
GROUP BY ALL
