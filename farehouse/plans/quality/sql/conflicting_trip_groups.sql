-- uses: stored_trips
SELECT feed, vendorid, pickup_datetime, dropoff_datetime, count(*) AS row_count,
    count(DISTINCT unique_row_id) AS fingerprints,
    min(total_amount) AS lowest_total, max(total_amount) AS highest_total
FROM stored_trips
WHERE unique_row_id IS NOT NULL
GROUP BY ALL
HAVING fingerprints > 1
