-- uses: raw_trips
SELECT feed, source_file, count(*) AS row_count,
    CASE WHEN regexp_full_match(source_file, feed || '_tripdata_\d{4}-(0[1-9]|1[0-2])\.csv\.gz')
        THEN TRY_CAST(source_file[-14:-8] || '-01' AS DATE) END AS file_date
FROM raw_trips
GROUP BY feed, source_file
