-- The lines of all feeds under their trip names, still as text.
SELECT 'green' AS feed, * RENAME (
    lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
    pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id)
FROM green_feed
UNION ALL BY NAME
SELECT 'yellow' AS feed, * RENAME (
    tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
    pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id)
FROM yellow_feed
UNION ALL BY NAME
SELECT 'fhv' AS feed, * RENAME (
    dispatching_base_num AS vendorid, sr_flag AS trip_type,
    affiliated_base_number AS store_and_fwd_flag,
    pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id)
FROM fhv_feed
