-- A peak begins at a pickup or at midnight, so the trips under way are counted at each of those.
-- uses: timed_trips
WITH trips AS (SELECT * FROM timed_trips WHERE seconds > 0 AND seconds <= 6 * 3600),
instants AS (
    SELECT service_type, pickup_datetime AS instant FROM trips
    UNION
    SELECT service_type, CAST(CAST(dropoff_datetime AS DATE) AS TIMESTAMP) FROM trips
),
levels AS (
    SELECT service_type, CAST(instant AS DATE) AS trip_date, instant, count(*) AS under_way
    FROM instants
    JOIN (
        SELECT *, unnest(list_distinct([pickup_date, CAST(dropoff_datetime AS DATE)])) AS on_date
        FROM trips
    ) USING (service_type)
    WHERE on_date = CAST(instant AS DATE)
        AND pickup_datetime <= instant AND instant < dropoff_datetime
    GROUP BY ALL
)
SELECT service_type, trip_date, under_way AS peak_trips, instant AS peak_at
FROM levels
QUALIFY row_number() OVER (
    PARTITION BY service_type, trip_date ORDER BY under_way DESC, instant) = 1
