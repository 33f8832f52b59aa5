-- uses: trip_fact
SELECT pickup_borough, pickup_zone, count(*) AS trips, CAST(sum(total_amount) AS DOUBLE) AS revenue
FROM trip_fact
GROUP BY ALL
