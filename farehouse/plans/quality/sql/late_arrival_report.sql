-- uses: cleaned_trips, delivered_files
SELECT feed, source_file,
    CAST(date_diff('month', pickup_datetime, file_date) AS INTEGER) AS months_late,
    count(*) AS trips, count(*) / any_value(row_count) AS file_share
FROM cleaned_trips
JOIN delivered_files USING (feed, source_file)
GROUP BY ALL
