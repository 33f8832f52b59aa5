-- uses: cleaned_trips, stored_trips
WITH trips AS (
    SELECT * FROM (SELECT * FROM cleaned_trips UNION ALL BY NAME SELECT * FROM stored_trips)
    WHERE feed <> 'fhv'
),
bucketed AS (
    SELECT feed, source_file, vendorid, ratecodeid, COLUMNS('(location_id|flag|type)$'),
        hour(pickup_datetime) AS pickup_datetime,
        floor(2 * asinh((epoch_us(dropoff_datetime) - epoch_us(trips.pickup_datetime)) / 6e7))
            AS dropoff_datetime,
        floor(passenger_count) AS passenger_count,
        floor(2 * asinh(COLUMNS('(amount|distance|extra|tax|fee|surcharge)$')))
    FROM trips
),
counts AS (
    SELECT feed, source_file, column_name,
        CASE WHEN spelling = 'nan' THEN NULL WHEN TRY_CAST(spelling AS DOUBLE) = 0 THEN '0'
            ELSE coalesce(CAST(TRY_CAST(spelling AS DOUBLE) AS VARCHAR), spelling) END AS bucket,
        count(*) AS n
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM bucketed)
        UNPIVOT INCLUDE NULLS (spelling FOR column_name IN (COLUMNS(* EXCLUDE (feed, source_file))))
    WHERE feed = 'green' OR column_name NOT IN ('ehail_fee', 'trip_type')
    GROUP BY ALL
),
shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY feed, source_file, column_name) AS part FROM counts
)
SELECT own.feed, own.source_file, own.column_name, CAST(sum(own.n) AS BIGINT) AS row_count,
    1 - sum(least(own.part, ifnull(usual.part, 0))) AS drift
FROM shares AS own
LEFT JOIN shares AS usual
    ON usual.source_file IS NULL AND usual.feed = own.feed AND usual.column_name = own.column_name
    AND usual.bucket IS NOT DISTINCT FROM own.bucket
WHERE own.source_file IS NOT NULL
GROUP BY ALL
