-- uses: timed_trips
WITH gaps AS (
    SELECT *, total_amount - list_sum([0, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
        ehail_fee, improvement_surcharge, congestion_surcharge]) AS gap
    FROM timed_trips
)
SELECT service_type, vendorid, pickup_month,
    CASE WHEN total_amount IS NULL THEN 'no_total' WHEN gap = 0 THEN 'balanced'
        WHEN gap = -congestion_surcharge THEN 'congestion_left_out'
        ELSE 'unexplained' END AS finding,
    count(*) AS trips, CAST(sum(gap) AS DOUBLE) AS net_gap,
    CAST(sum(abs(gap)) AS DOUBLE) AS absolute_gap
FROM gaps
GROUP BY ALL
