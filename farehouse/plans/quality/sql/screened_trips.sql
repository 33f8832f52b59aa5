-- uses: timed_trips
SELECT *,
    (seconds > 0 AND seconds <= 6 * 3600) IS NOT TRUE AS bad_duration,
    (trip_distance > 0 AND trip_distance <= 200) IS NOT TRUE AS bad_distance,
    NOT bad_duration AND NOT bad_distance
        AND CAST(trip_distance AS DECIMAL(38, 6)) * 3600 > 80 * seconds AS bad_speed,
    (fare_amount > 0 AND fare_amount <= 500) IS NOT TRUE AS bad_fare,
    NOT (bad_duration OR bad_distance OR bad_speed OR bad_fare) AS is_plausible
FROM timed_trips
