-- The control totals of the taxi histories and of the models that are built from them.
-- uses: stored_trips, staged_trips, trip_fact, exact_mart
WITH amounts(relation_name, total_amount, tip_amount) AS (
    SELECT feed || '_history', TRY_CAST(total_amount::VARCHAR AS DECIMAL(18, 6)),
        TRY_CAST(tip_amount::VARCHAR AS DECIMAL(18, 6))
    FROM stored_trips
    UNION ALL
    SELECT 'stage_' || lower(service_type) || '_trips', total_amount, tip_amount FROM staged_trips
    UNION ALL
    SELECT 'trip_fact', total_amount, tip_amount FROM trip_fact
    UNION ALL
    SELECT 'monthly_zone_revenue', revenue_monthly_total_amount, revenue_monthly_tip_amount
    FROM exact_mart
)
SELECT name AS relation_name, count(relation_name) AS row_count,
    CAST(sum(total_amount) AS DOUBLE) AS revenue, CAST(sum(tip_amount) AS DOUBLE) AS tips
FROM unnest(['green_history', 'yellow_history', 'stage_green_trips', 'stage_yellow_trips',
    'trip_fact', 'monthly_zone_revenue']) AS names(name)
LEFT JOIN amounts ON relation_name = name
GROUP BY name
