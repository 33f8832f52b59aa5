-- uses: zone_months
WITH compared AS (
    SELECT own.revenue_zone, own.revenue_month, own.service_type, own.amount,
        max(other.amount) FILTER (other.revenue_month + INTERVAL 1 MONTH = own.revenue_month)
            AS month_ago,
        max(other.amount) FILTER (other.revenue_month + INTERVAL 1 YEAR = own.revenue_month)
            AS year_ago,
        sum(other.amount) FILTER (year(other.revenue_month) = year(own.revenue_month)) AS so_far
    FROM zone_months AS own
    JOIN zone_months AS other
        ON other.revenue_zone IS NOT DISTINCT FROM own.revenue_zone
        AND other.service_type = own.service_type
        AND other.revenue_month <= own.revenue_month
    GROUP BY ALL
)
SELECT revenue_zone, revenue_month, service_type, CAST(amount AS DOUBLE) AS revenue,
    CAST(month_ago AS DOUBLE) AS previous_month_revenue,
    CAST(year_ago AS DOUBLE) AS previous_year_revenue,
    CAST(amount - month_ago AS DOUBLE) / nullif(abs(month_ago), 0) AS month_growth,
    CAST(amount - year_ago AS DOUBLE) / nullif(abs(year_ago), 0) AS year_growth,
    CAST(so_far AS DOUBLE) AS year_to_date
FROM compared
