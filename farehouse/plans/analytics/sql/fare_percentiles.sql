-- uses: timed_trips
SELECT service_type, pickup_month, count(*) AS trips,
    quantile_cont(fare, 0.5) AS fare_p50, quantile_cont(fare, 0.9) AS fare_p90,
    quantile_cont(fare, 0.95) AS fare_p95, quantile_cont(fare, 0.99) AS fare_p99
FROM (SELECT *, CAST(fare_amount AS DOUBLE) AS fare FROM timed_trips WHERE fare_amount > 0)
GROUP BY ALL
