-- The panels taken directly from the fact, which the summary has to reproduce.
-- uses: timed_trips
SELECT panel, service_type,
    IF(panel = 'month', pickup_month, NULL) AS pickup_month,
    IF(panel = 'zone', pickup_borough, NULL) AS pickup_borough,
    IF(panel = 'zone', pickup_zone, NULL) AS pickup_zone,
    IF(panel = 'payment', payment_type_description, NULL) AS payment_type_description,
    count(*) AS total_trips, CAST(sum(total_amount) AS DOUBLE) AS total_revenue,
    CAST(sum(tip_amount) AS DOUBLE) AS total_tips,
    avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_trip_distance
FROM (SELECT unnest(['kpi', 'month', 'zone', 'payment']) AS panel, * FROM timed_trips)
GROUP BY ALL
