-- uses: feed_delivery_calendar, inserted_trips
WITH files AS (
    SELECT feed, file_year, file_month, row_count AS rows_read,
        (SELECT count(*) FROM inserted_trips AS trip
            WHERE trip.feed = file.feed AND period = file_year * 100 + file_month) AS rows_inserted,
        (SELECT count(*) FROM stored_trips AS trip WHERE trip.feed = file.feed) AS given_rows
    FROM feed_delivery_calendar AS file
    WHERE status = 'selected'
)
SELECT * EXCLUDE (given_rows), rows_read - rows_inserted AS rows_skipped,
    CAST(given_rows + sum(rows_inserted) OVER (PARTITION BY feed ORDER BY file_year, file_month)
        AS BIGINT) AS history_rows
FROM files
