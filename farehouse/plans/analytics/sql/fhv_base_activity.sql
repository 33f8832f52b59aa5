-- uses: for_hire_trips
SELECT base, CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS pickup_month,
    count(*) AS trips, count(*) FILTER (trip_type = '1') AS shared_trips,
    count(*) FILTER (affiliate <> base) AS affiliate_trips,
    count(*) FILTER (pickup_location_id IS NULL OR dropoff_location_id IS NULL) AS unlocated_trips,
    count(DISTINCT CAST(pickup_datetime AS DATE)) AS active_days
FROM for_hire_trips
GROUP BY ALL
