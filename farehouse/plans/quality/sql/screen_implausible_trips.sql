-- uses: screened_trips
SELECT service_type, tripid, unique_row_id, bad_duration, bad_distance, bad_speed, bad_fare
FROM screened_trips
WHERE NOT is_plausible
