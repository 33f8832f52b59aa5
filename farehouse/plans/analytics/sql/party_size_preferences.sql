-- uses: trip_fact
SELECT passenger_count, count(*) AS trips,
    count(*) FILTER (service_type = 'Green') / count(*) AS green_share,
    count(*) FILTER (payment_type = 1) / count(*) AS card_share,
    count(*) FILTER (payment_type = 2) / count(*) AS cash_share,
    count(*) FILTER (payment_type NOT IN (1, 2)) / count(*) AS other_share,
    avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_trip_distance
FROM trip_fact
GROUP BY ALL
