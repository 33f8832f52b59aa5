-- uses: exact_mart
SELECT revenue_zone, revenue_month, service_type, revenue_monthly_total_amount AS amount,
    total_monthly_trips AS trips
FROM exact_mart
WHERE revenue_month IS NOT NULL
