-- uses: landed_trips
SELECT * EXCLUDE (feed, period) REPLACE (
        CAST(payment_type AS DOUBLE) AS payment_type, CAST(trip_type AS DOUBLE) AS trip_type),
    NOT EXISTS (
        SELECT 1 FROM yellow_history AS old WHERE old.unique_row_id = trip.unique_row_id
    ) AS inserted
FROM landed_trips AS trip
WHERE feed = 'yellow' AND period = 202008
