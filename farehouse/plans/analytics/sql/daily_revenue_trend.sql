-- uses: timed_trips
WITH calendar AS (
    SELECT pickup_borough, DATE '2019-01-01' + CAST(unnest(range(731)) AS INTEGER) AS pickup_date
    FROM (SELECT DISTINCT pickup_borough FROM timed_trips WHERE year(pickup_date) IN (2019, 2020))
),
daily AS (
    SELECT pickup_borough, pickup_date, count(tripid) AS trips,
        coalesce(sum(total_amount), 0) AS amount
    FROM calendar
    LEFT JOIN timed_trips USING (pickup_borough, pickup_date)
    GROUP BY ALL
)
SELECT pickup_borough, pickup_date, trips, CAST(amount AS DOUBLE) AS revenue,
    avg(trips) OVER (series ROWS 6 PRECEDING) AS trips_avg_7d,
    avg(amount) OVER (series ROWS 6 PRECEDING) AS revenue_avg_7d,
    avg(amount) OVER (series ROWS 27 PRECEDING) AS revenue_avg_28d
FROM daily
WINDOW series AS (PARTITION BY pickup_borough ORDER BY pickup_date)
