-- uses: timed_trips, zone_dimension
SELECT *, trips / sum(trips) OVER (PARTITION BY service_type, pickup_month) AS trip_share
FROM (
    SELECT service_type, pickup_month, origin.service_zone AS pickup_service_zone,
        goal.service_zone AS dropoff_service_zone,
        count(*) AS trips, CAST(sum(total_amount) AS DOUBLE) AS revenue
    FROM timed_trips
    JOIN zone_dimension AS origin ON origin.locationid = pickup_locationid
    JOIN zone_dimension AS goal ON goal.locationid = dropoff_locationid
    GROUP BY ALL
)
