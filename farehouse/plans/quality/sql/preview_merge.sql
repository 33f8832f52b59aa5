-- uses: landed_trips, stored_trips, delivered_files
WITH versions AS (
    SELECT feed, period, unique_row_id, round(COLUMNS('(tip|total)_amount'), 6) FROM landed_trips
    UNION ALL
    SELECT feed, 0, unique_row_id, round(COLUMNS('(tip|total)_amount'), 6) FROM stored_trips
),
firsts AS (
    SELECT feed, period,
        period = min(period) OVER (PARTITION BY feed, unique_row_id) AS is_new_trip,
        period = min(period) OVER (PARTITION BY feed, unique_row_id, tip_amount, total_amount)
            AS is_new_version
    FROM versions
),
files AS (
    SELECT *, year(file_date) * 100 + month(file_date) AS period,
        feed || year(file_date) IN ('green2019', 'green2020', 'yellow2020', 'fhv2019')
            AS is_configured
    FROM delivered_files
)
SELECT feed, source_file,
    IF(count(is_new_trip) > 0, 'accepted', IF(is_configured, 'rejected', 'ignored')) AS status,
    row_count,
    count(*) FILTER (is_new_trip) AS inserts,
    count(*) FILTER (NOT is_new_version) AS repeats,
    count(*) FILTER (is_new_version AND NOT is_new_trip) AS ignored_corrections
FROM files
LEFT JOIN firsts USING (feed, period)
GROUP BY feed, source_file, is_configured, row_count
