-- uses: staged_trips, known_zones
SELECT tripid, unique_row_id, filename, vendorid, ratecodeid,
    pickup_locationid, origin.borough AS pickup_borough, origin.zone AS pickup_zone,
    dropoff_locationid, goal.borough AS dropoff_borough, goal.zone AS dropoff_zone,
    trip.* EXCLUDE (tripid, unique_row_id, filename, vendorid, ratecodeid, pickup_locationid,
        dropoff_locationid)
FROM staged_trips AS trip
JOIN known_zones AS origin ON origin.locationid = pickup_locationid
JOIN known_zones AS goal ON goal.locationid = dropoff_locationid
