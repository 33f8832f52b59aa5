-- uses: stored_trips
WITH cells AS (
    SELECT feed, column_name, word FROM stored_trips
        UNPIVOT INCLUDE NULLS (word FOR column_name IN (COLUMNS('(id|name|flag|type)$')))
    UNION ALL BY NAME
    SELECT feed, column_name, moment FROM stored_trips
        UNPIVOT INCLUDE NULLS (moment FOR column_name IN (COLUMNS('datetime$')))
    UNION ALL BY NAME
    SELECT feed, column_name, nullif(number, 'NaN') AS number FROM stored_trips
        UNPIVOT INCLUDE NULLS (
            number FOR column_name IN (COLUMNS('(ount|distance|extra|tax|fee|surcharge)$')))
)
SELECT feed, column_name, count(*) AS row_count,
    count(*) - count(word) - count(moment) - count(number) AS null_count,
    count(DISTINCT word) + count(DISTINCT moment) + count(DISTINCT number) AS distinct_count,
    min(number) AS min_number, max(number) AS max_number,
    min(moment) AS min_time, max(moment) AS max_time,
    CAST(max(length(word)) AS INTEGER) AS max_length
FROM cells
GROUP BY ALL
