-- uses: feeds_to_revenue_mart, monthly_zone_revenue
WITH sides AS (
    SELECT false AS is_new, * FROM monthly_zone_revenue
    UNION ALL
    SELECT true, * FROM feeds_to_revenue_mart
)
SELECT revenue_zone, revenue_month, service_type,
    IF(count(*) = 2, 'changed', IF(bool_or(is_new), 'added', 'removed')) AS change_kind,
    max(IF(is_new, 0, total_monthly_trips)) AS trips_before,
    max(IF(is_new, total_monthly_trips, 0)) AS trips_after,
    max(revenue_monthly_total_amount) FILTER (NOT is_new) AS revenue_before,
    max(revenue_monthly_total_amount) FILTER (is_new) AS revenue_after
FROM sides
GROUP BY revenue_zone, revenue_month, service_type
HAVING trips_before <> trips_after OR revenue_before IS DISTINCT FROM revenue_after
