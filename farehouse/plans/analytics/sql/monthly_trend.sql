-- uses: timed_trips
SELECT pickup_month, count(*) AS trips, CAST(sum(total_amount) AS DOUBLE) AS revenue
FROM timed_trips
GROUP BY ALL
