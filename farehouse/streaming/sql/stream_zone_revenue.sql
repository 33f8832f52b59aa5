-- uses: monthly_zone_revenue
SELECT * FROM monthly_zone_revenue WHERE service_type = 'Yellow'
