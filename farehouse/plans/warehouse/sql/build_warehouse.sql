-- uses: quality_report
WITH models(model, "materialized", row_count) AS (
    SELECT 'stage_green_trips', 'view', count(*) FROM staged_trips WHERE service_type = 'Green'
    UNION ALL
    SELECT 'stage_yellow_trips', 'view', count(*) FROM staged_trips WHERE service_type = 'Yellow'
    UNION ALL
    SELECT 'zone_dimension', 'table', count(*) FROM zone_dimension
    UNION ALL
    SELECT 'trip_fact', 'table', count(*) FROM trip_fact
    UNION ALL
    SELECT 'monthly_zone_revenue', 'table', count(*) FROM exact_mart
)
SELECT models.*, count(report.status) AS checks,
    count(*) FILTER (report.status <> 'pass') AS failed_checks,
    CASE WHEN bool_or(report.status = 'error') THEN 'error'
        WHEN bool_or(report.status = 'warn') THEN 'warn' ELSE 'pass' END AS status
FROM models
LEFT JOIN quality_report AS report USING (model)
GROUP BY ALL
