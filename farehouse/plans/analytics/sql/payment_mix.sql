-- uses: trip_fact
SELECT payment_type_description, count(*) AS trips, CAST(sum(total_amount) AS DOUBLE) AS revenue,
    CAST(sum(tip_amount) AS DOUBLE) AS tips,
    count(*) / (SELECT count(*) FROM trip_fact) AS trip_share
FROM trip_fact
GROUP BY payment_type_description
