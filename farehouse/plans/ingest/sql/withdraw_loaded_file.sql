WITH other_files AS (SELECT * FROM green_feed WHERE source_file <> 'green_tripdata_2020-09.csv.gz')
SELECT * FROM (
WITH green_feed AS (SELECT * FROM other_files)
SELECT * FROM (
-- include: backfill_green_history
))
