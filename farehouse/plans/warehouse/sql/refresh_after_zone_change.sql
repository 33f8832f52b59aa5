-- uses: trip_fact, known_zones
WITH new_fact AS (
    WITH zone_lookup AS (SELECT * FROM zone_lookup_revised)
    SELECT * FROM (
-- include: trip_fact
    )
),
sides AS (
    SELECT false AS is_new, false AS is_relabelled, * FROM trip_fact
    UNION ALL
    SELECT true, origin.locationid IS NOT NULL AND goal.locationid IS NOT NULL
        AND [origin.borough, origin.zone, goal.borough, goal.zone]
            IS DISTINCT FROM [pickup_borough, pickup_zone, dropoff_borough, dropoff_zone],
        new_fact.*
    FROM new_fact
    LEFT JOIN known_zones AS origin ON origin.locationid = pickup_locationid
    LEFT JOIN known_zones AS goal ON goal.locationid = dropoff_locationid
),
figures AS (
    SELECT pickup_zone AS revenue_zone,
        CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS revenue_month, service_type,
        count(*) FILTER (NOT is_new) AS trips_before, count(*) FILTER (is_new) AS trips_after,
        sum(total_amount) FILTER (NOT is_new) AS old_sum,
        sum(total_amount) FILTER (is_new) AS new_sum,
        count(*) FILTER (is_relabelled) AS relabelled_trips
    FROM sides
    GROUP BY ALL
)
SELECT revenue_zone, revenue_month, service_type,
    CASE WHEN trips_before = 0 THEN 'added' WHEN trips_after = 0 THEN 'removed'
        WHEN trips_before <> trips_after OR old_sum IS DISTINCT FROM new_sum THEN 'changed'
        WHEN relabelled_trips > 0 THEN 'relabelled' END AS change_kind,
    trips_before, trips_after, CAST(old_sum AS DOUBLE) AS revenue_before,
    CAST(new_sum AS DOUBLE) AS revenue_after, relabelled_trips
FROM figures
WHERE change_kind IS NOT NULL
