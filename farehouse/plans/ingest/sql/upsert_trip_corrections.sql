-- uses: landed_trips, backfill_yellow_history
WITH winners AS (
    SELECT unique_row_id, tip_amount, total_amount
    FROM landed_trips
    WHERE feed = 'yellow'
    QUALIFY row_number() OVER (
        PARTITION BY unique_row_id
        ORDER BY period DESC, total_amount DESC NULLS LAST, tip_amount DESC NULLS LAST) = 1
)
SELECT trip.* REPLACE (
    IF(winner.unique_row_id IS NULL, trip.tip_amount, winner.tip_amount) AS tip_amount,
    IF(winner.unique_row_id IS NULL, trip.total_amount, winner.total_amount) AS total_amount)
FROM backfill_yellow_history AS trip
LEFT JOIN winners AS winner ON winner.unique_row_id = trip.unique_row_id
