-- uses: cleaned_trips, known_zones
SELECT borough AS pickup_borough,
    time_bucket(INTERVAL 15 MINUTES, pickup_datetime) - to_minutes(earlier) AS window_start,
    count(*) FILTER (feed = 'green') AS green_trips,
    count(*) FILTER (feed = 'yellow') AS yellow_trips
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM cleaned_trips)
JOIN known_zones ON locationid = floor(TRY_CAST(pickup_location_id AS DOUBLE))
WHERE feed <> 'fhv' AND pickup_datetime IS NOT NULL
GROUP BY ALL
