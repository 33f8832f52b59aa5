-- uses: staged_models, exact_mart
SELECT model, 'unique_row_id' AS column_name, service_type, tripid
FROM staged_models
WHERE unique_row_id IS NULL
UNION ALL BY NAME
SELECT 'monthly_zone_revenue' AS model, 'revenue_monthly_total_amount' AS column_name,
    service_type, revenue_zone, revenue_month
FROM exact_mart
WHERE revenue_monthly_total_amount IS NULL
