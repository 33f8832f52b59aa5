-- uses: trip_fact
WITH moves AS (
    SELECT pickup_locationid AS locationid, hour(pickup_datetime) AS hour_of_day, -1 AS change
    FROM trip_fact
    UNION ALL
    SELECT dropoff_locationid, hour(dropoff_datetime), 1 FROM trip_fact
),
clock AS (
    SELECT locationid, CAST(unnest(range(24)) AS INTEGER) AS hour_of_day
    FROM (SELECT DISTINCT locationid FROM moves WHERE hour_of_day IS NOT NULL)
)
SELECT *, arrivals - departures AS net_flow,
    CAST(sum(arrivals - departures) OVER (PARTITION BY locationid ORDER BY hour_of_day) AS BIGINT)
        AS running_net_flow
FROM (
    SELECT clock.*, count(*) FILTER (change = 1) AS arrivals,
        count(*) FILTER (change = -1) AS departures
    FROM clock
    LEFT JOIN moves USING (locationid, hour_of_day)
    GROUP BY ALL
)
