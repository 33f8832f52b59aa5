WITH cells AS (
    SELECT 'green' AS feed, * FROM green_feed
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_file))))
    UNION ALL
    SELECT 'yellow', * FROM yellow_feed
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_file))))
    UNION ALL
    SELECT 'fhv', * FROM fhv_feed
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_file))))
),
fates AS (
    SELECT *, CASE
        WHEN cell IS NULL OR cell = '' THEN 'blank'
        WHEN cell IN ('N', 'nan', 'NaT', 'NULL', 'NA', 'N/A') THEN 'token'
        WHEN column_name LIKE '%datetime' AND NOT (
            regexp_full_match(cell, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND cell >= '0001'
            AND try_strptime(cell, '%Y-%m-%d %H:%M:%S') IS NOT NULL) THEN 'unreadable'
        WHEN regexp_matches(column_name, '(ount|distance|extra|tax|fee|surcharge)$') AND NOT (
            regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(TRY_CAST(cell AS DOUBLE)) IS TRUE) THEN 'unreadable'
        ELSE 'kept'
    END AS fate
    FROM cells
)
SELECT feed, source_file, column_name,
    count(*) FILTER (fate = 'blank') AS blank_cells,
    count(*) FILTER (fate = 'token') AS token_cells,
    count(*) FILTER (fate = 'unreadable') AS unreadable_cells,
    count(*) FILTER (fate = 'kept') AS kept_cells
FROM fates
GROUP BY ALL
