-- uses: taxi_totals, backfill_green_history, upsert_trip_corrections, backfill_fhv_history
WITH loaded AS (
    WITH green_history AS (SELECT * FROM backfill_green_history),
    yellow_history AS (SELECT * FROM backfill_yellow_history)
    SELECT * FROM (
-- include: taxi_totals
    )
),
corrected AS (
    WITH green_history AS (SELECT * FROM backfill_green_history),
    yellow_history AS (SELECT * FROM upsert_trip_corrections)
    SELECT * FROM (
-- include: taxi_totals
    )
),
built(name) AS (VALUES ('trip_fact'), ('monthly_zone_revenue'))
SELECT unnest(IF(relation_name IN (FROM built), [1, 2, 3], [1])) AS stage, * FROM taxi_totals
UNION ALL
SELECT 2, * FROM loaded WHERE relation_name NOT IN (FROM built)
UNION ALL
SELECT unnest(IF(relation_name IN (FROM built), [4], [3, 4])), * FROM corrected
UNION ALL
SELECT stage, 'fhv_history', IF(stage = 1, 0, (SELECT count(*) FROM backfill_fhv_history)),
    NULL, NULL
FROM unnest([1, 2, 3, 4]) AS stages(stage)
