-- uses: trip_fact
SELECT *, trips / sum(trips) OVER (PARTITION BY pickup_borough) AS borough_share
FROM (
    SELECT pickup_borough, CAST(isodow(pickup_datetime) AS INTEGER) AS weekday,
        CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
        count(*) AS trips, CAST(sum(total_amount) AS DOUBLE) AS revenue
    FROM trip_fact
    WHERE pickup_datetime IS NOT NULL
    GROUP BY ALL
)
