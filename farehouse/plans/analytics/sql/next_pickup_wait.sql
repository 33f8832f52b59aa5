-- uses: trip_fact
WITH waits AS (
    SELECT arrival.service_type, arrival.dropoff_locationid AS locationid,
        (epoch_us(departure.pickup_datetime) - epoch_us(arrival.dropoff_datetime)) / 1e6 AS waited
    FROM (SELECT * FROM trip_fact WHERE dropoff_datetime IS NOT NULL) AS arrival
    ASOF LEFT JOIN (SELECT * FROM trip_fact WHERE pickup_datetime IS NOT NULL) AS departure
        ON arrival.service_type = departure.service_type
        AND arrival.dropoff_locationid = departure.pickup_locationid
        AND arrival.dropoff_datetime < departure.pickup_datetime
)
SELECT service_type, locationid, count(*) AS dropoffs,
    count(*) FILTER (waited <= 3600) AS followed,
    avg(waited) FILTER (waited <= 3600) AS avg_wait_seconds
FROM waits
GROUP BY ALL
