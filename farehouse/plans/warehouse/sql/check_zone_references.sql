-- uses: staged_models, zone_dimension
SELECT model, column_name, locationid, tripid, unique_row_id
FROM staged_models UNPIVOT (locationid FOR column_name IN (pickup_locationid, dropoff_locationid))
WHERE locationid NOT IN (SELECT locationid FROM zone_dimension)
