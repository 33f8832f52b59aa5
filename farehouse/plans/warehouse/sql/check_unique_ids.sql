-- uses: staged_models, trip_fact
SELECT *, count(*) AS n_records
FROM (
    SELECT model, 'unique_row_id' AS column_name, unique_row_id AS id_value FROM staged_models
    UNION ALL
    SELECT 'trip_fact', 'tripid', tripid FROM trip_fact
)
WHERE id_value IS NOT NULL
GROUP BY ALL
HAVING n_records > 1
