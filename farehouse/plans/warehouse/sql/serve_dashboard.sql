-- uses: dashboard_from_summary, backfill_green_history, backfill_yellow_history
SELECT 1 AS request, false AS summary_refreshed, * FROM dashboard_from_summary
UNION ALL
SELECT unnest([2, 3]), unnest([true, false]), *
FROM (
    WITH green_history AS (SELECT * FROM backfill_green_history),
    yellow_history AS (SELECT * FROM backfill_yellow_history)
    SELECT * FROM (
-- include: dashboard_from_summary
    )
)
