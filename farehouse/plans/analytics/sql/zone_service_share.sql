-- uses: known_zones, trip_fact, backfill_fhv_history
WITH counts AS (
    SELECT locationid, borough, zone,
        (SELECT count(*) FROM trip_fact
            WHERE service_type = 'Green' AND pickup_locationid = locationid) AS green_trips,
        (SELECT count(*) FROM trip_fact
            WHERE service_type = 'Yellow' AND pickup_locationid = locationid) AS yellow_trips,
        (SELECT count(*) FROM backfill_fhv_history
            WHERE floor(TRY_CAST(pickup_location_id AS DOUBLE)) = locationid) AS fhv_trips
    FROM known_zones
)
SELECT *, fhv_trips / nullif(green_trips + yellow_trips + fhv_trips, 0) AS fhv_share,
    CASE WHEN fhv_share IS NULL THEN NULL
        WHEN green_trips >= yellow_trips AND green_trips >= fhv_trips THEN 'Green'
        WHEN yellow_trips >= fhv_trips THEN 'Yellow' ELSE 'FHV' END AS leader
FROM counts
