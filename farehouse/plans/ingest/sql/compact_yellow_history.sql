SELECT *, CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS pickup_month,
    count(*) AS copies
FROM yellow_history
GROUP BY ALL
