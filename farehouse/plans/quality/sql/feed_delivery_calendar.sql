-- uses: delivered_files
WITH configured AS (
    SELECT feed, make_date(file_year, unnest(range(1, 13)), 1) AS file_date, true AS is_configured
    FROM (VALUES ('green', 2019), ('green', 2020), ('yellow', 2020), ('fhv', 2019))
        AS feed_years(feed, file_year)
)
SELECT feed, CAST(year(file_date) AS INTEGER) AS file_year,
    CAST(month(file_date) AS INTEGER) AS file_month,
    feed || strftime(file_date, '_tripdata_%Y-%m.csv.gz') AS raw_name,
    feed || strftime(file_date, '_%Y_%-m.csv') AS cleaned_name,
    coalesce(row_count, 0) AS row_count,
    CASE WHEN source_file IS NULL THEN 'missing' WHEN is_configured THEN 'selected'
        ELSE 'not_configured' END AS status
FROM configured
FULL JOIN delivered_files USING (feed, file_date)
WHERE file_date IS NOT NULL
