-- uses: timed_trips
SELECT pickup_zone AS revenue_zone, pickup_month AS revenue_month, service_type,
    sum(fare_amount) AS revenue_monthly_fare,
    sum(COLUMNS('extra|mta_tax|(?:tip|tolls|total)_amount|ehail_fee|improvement_surcharge'))
        AS "revenue_monthly_\0",
    count(*) AS total_monthly_trips,
    avg(COLUMNS('passenger_count|trip_distance')) AS "avg_monthly_\0"
FROM timed_trips
GROUP BY ALL
