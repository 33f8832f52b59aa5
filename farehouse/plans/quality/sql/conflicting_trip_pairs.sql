-- uses: stored_trips, zone_dimension
WITH sides AS (
    SELECT *
    FROM stored_trips
    JOIN zone_dimension ON locationid = floor(TRY_CAST(pickup_location_id AS DOUBLE))
)
SELECT a.feed, a.vendorid, a.pickup_datetime, a.dropoff_datetime,
    a.unique_row_id AS row_id_a, b.unique_row_id AS row_id_b,
    a.zone AS zone_a, b.zone AS zone_b, a.total_amount AS total_a, b.total_amount AS total_b
FROM sides AS a
JOIN sides AS b
    ON a.feed = b.feed
    AND a.vendorid IS NOT DISTINCT FROM b.vendorid
    AND a.pickup_datetime IS NOT DISTINCT FROM b.pickup_datetime
    AND a.dropoff_datetime IS NOT DISTINCT FROM b.dropoff_datetime
    AND a.unique_row_id <> b.unique_row_id
