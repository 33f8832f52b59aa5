-- The fact with the month, day and duration that reports group and filter by.
-- uses: trip_fact
SELECT *, CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS pickup_month,
    CAST(pickup_datetime AS DATE) AS pickup_date,
    (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6 AS seconds
FROM trip_fact
