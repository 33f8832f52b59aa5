-- uses: trip_fact
SELECT count(*) AS total_trips, CAST(sum(total_amount) AS DOUBLE) AS total_revenue,
    CAST(sum(tip_amount) AS DOUBLE) AS total_tips,
    avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_trip_distance
FROM trip_fact
