-- uses: stored_trips
WITH compared AS (
    SELECT feed, unique_row_id,
        [vendorid, pickup_location_id, dropoff_location_id] AS ids,
        [pickup_datetime, dropoff_datetime] AS times,
        [round(fare_amount, 6), round(trip_distance, 6)] AS meter,
        [store_and_fwd_flag, ratecodeid, payment_type, trip_type] AS codes,
        [round(number, 6) FOR number IN [passenger_count, extra, mta_tax, tip_amount, tolls_amount,
            ehail_fee, improvement_surcharge, total_amount, congestion_surcharge]] AS charges
    FROM stored_trips
    WHERE unique_row_id IS NOT NULL
)
SELECT feed, unique_row_id, count(*) AS row_count,
    count(DISTINCT (ids, times, meter)) AS identities,
    count(DISTINCT (ids, times, meter, codes, charges)) AS versions,
    CASE WHEN identities > 1 THEN 'collision' WHEN versions > 1 THEN 'correction'
        ELSE 'repeat' END AS kind
FROM compared
GROUP BY feed, unique_row_id
HAVING row_count > 1
