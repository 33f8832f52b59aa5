-- uses: green_places, known_zones
WITH trips AS (
    SELECT 'Green' AS service_type, * FROM green_places
    UNION ALL
    SELECT 'Yellow', *, 1 FROM yellow_history
)
SELECT service_type,
    CASE
        WHEN vendorid IS NULL THEN 'no_vendor'
        WHEN place > 1 THEN 'duplicate'
        WHEN service_type = 'Yellow' AND year(pickup_datetime) IS DISTINCT FROM 2020
            THEN 'outside_year'
        WHEN origin.locationid IS NULL THEN 'bad_pickup_zone'
        WHEN goal.locationid IS NULL THEN 'bad_dropoff_zone'
        ELSE 'kept'
    END AS outcome,
    count(*) AS trips,
    CAST(sum(CAST(nullif(CAST(total_amount AS VARCHAR), 'nan') AS DECIMAL(18, 6))) AS DOUBLE)
        AS revenue
FROM trips
LEFT JOIN known_zones AS origin
    ON origin.locationid = floor(ifnull(TRY_CAST(pickup_location_id AS DOUBLE), 0))
LEFT JOIN known_zones AS goal
    ON goal.locationid = floor(ifnull(TRY_CAST(dropoff_location_id AS DOUBLE), 0))
GROUP BY ALL
