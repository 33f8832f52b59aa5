-- uses: trip_fact
WITH levels AS (
    SELECT [service_type, pickup_borough, pickup_zone][1:depth] AS trail, count(*) AS trips,
        CAST(sum(total_amount) AS DOUBLE) AS revenue
    FROM (SELECT unnest([0, 1, 2, 3]) AS depth, * FROM trip_fact)
    GROUP BY ALL
)
SELECT CAST(len(own.trail) AS INTEGER) AS depth, own.trail[1] AS service_type,
    own.trail[2] AS pickup_borough, own.trail[3] AS pickup_zone, own.trips, own.revenue,
    own.revenue / nullif(parent.revenue, 0) AS parent_share
FROM levels AS own
LEFT JOIN levels AS parent ON parent.trail = array_pop_back(own.trail) AND len(own.trail) > 0
