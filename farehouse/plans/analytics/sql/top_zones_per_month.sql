-- uses: zone_months
SELECT revenue_month, service_type,
    CAST(row_number() OVER (peers ORDER BY amount DESC, revenue_zone NULLS LAST) AS INTEGER)
        AS zone_rank,
    revenue_zone, trips, CAST(amount AS DOUBLE) AS revenue,
    CAST(amount AS DOUBLE) / nullif(sum(amount) OVER peers, 0) AS revenue_share
FROM zone_months
WHERE amount IS NOT NULL
WINDOW peers AS (PARTITION BY revenue_month, service_type)
QUALIFY zone_rank <= 10
