-- uses: timed_trips
WITH calendar AS (
    SELECT service_type, pickup_borough,
        CAST(unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY)) AS DATE)
            AS pickup_date
    FROM timed_trips
    WHERE year(pickup_date) IN (2019, 2020)
    GROUP BY service_type, pickup_borough
),
daily AS (
    SELECT calendar.*, count(tripid) AS trips
    FROM calendar
    LEFT JOIN timed_trips USING (service_type, pickup_borough, pickup_date)
    GROUP BY ALL
),
compared AS (
    SELECT own.*, median(earlier.trips) AS expected_trips
    FROM daily AS own
    JOIN daily AS earlier USING (service_type, pickup_borough)
    WHERE own.pickup_date - earlier.pickup_date IN (7, 14, 21, 28)
    GROUP BY ALL
    HAVING count(*) = 4
)
SELECT *, IF(trips < expected_trips, 'drop', 'spike') AS direction
FROM compared
WHERE expected_trips >= 5 AND (2 * trips <= expected_trips OR trips >= 2 * expected_trips)
