-- uses: stage_yellow_trips
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY tripid, dropoff_datetime, pickup_locationid, dropoff_locationid, fare_amount
        ORDER BY abs(total_amount) DESC NULLS LAST, total_amount NULLS LAST,
            unique_row_id NULLS LAST
    ) AS place
    FROM stage_yellow_trips
)
SELECT refund.tripid, refund.unique_row_id AS refund_row_id, refund.total_amount AS refund_total,
    charge.place IS NOT NULL AS "matched",
    charge.unique_row_id AS charge_row_id, charge.total_amount AS charge_total,
    CAST(refund.total_amount + charge.total_amount AS DECIMAL(18, 6)) AS net_total
FROM numbered AS refund
LEFT JOIN numbered AS charge
    ON charge.tripid = refund.tripid
    AND charge.dropoff_datetime IS NOT DISTINCT FROM refund.dropoff_datetime
    AND charge.pickup_locationid = refund.pickup_locationid
    AND charge.dropoff_locationid = refund.dropoff_locationid
    AND charge.fare_amount = -refund.fare_amount
    AND charge.place = refund.place
WHERE refund.fare_amount < 0
