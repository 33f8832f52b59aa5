-- uses: timed_trips
SELECT pickup_locationid, dropoff_locationid, pickup_zone, dropoff_zone, count(*) AS trips,
    CAST(sum(total_amount) AS DOUBLE) AS revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_locationid) AS origin_share,
    median(seconds) FILTER (seconds > 0) AS median_seconds
FROM timed_trips
GROUP BY pickup_locationid, dropoff_locationid, pickup_zone, dropoff_zone
