-- uses: landed_trips, stored_trips
SELECT *
FROM landed_trips AS trip
WHERE NOT EXISTS (
        SELECT 1 FROM stored_trips AS old
        WHERE old.feed = trip.feed AND old.unique_row_id = trip.unique_row_id)
    AND NOT EXISTS (
        SELECT 1 FROM landed_trips AS earlier
        WHERE earlier.feed = trip.feed AND earlier.unique_row_id = trip.unique_row_id
            AND earlier.period < trip.period)
