-- uses: staged_trips
SELECT * EXCLUDE (service_type) FROM staged_trips WHERE service_type = 'Yellow'
