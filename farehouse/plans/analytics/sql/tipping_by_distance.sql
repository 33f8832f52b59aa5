-- uses: trip_fact
SELECT service_type, pickup_borough,
    CASE WHEN trip_distance IS NULL OR trip_distance <= 0 THEN 'unknown'
        WHEN trip_distance < 2 THEN 'short' WHEN trip_distance < 5 THEN 'medium'
        WHEN trip_distance < 10 THEN 'long' ELSE 'very_long' END AS distance_band,
    count(*) AS trips, count(*) FILTER (tip_amount > 0) / count(*) AS tipped_share,
    avg(tip_amount) AS avg_tip, CAST(sum(tip_amount) AS DOUBLE) / sum(fare_amount) AS tip_rate
FROM trip_fact
WHERE payment_type = 1 AND fare_amount > 0 AND tip_amount >= 0
GROUP BY ALL
