-- uses: inserted_trips
SELECT * EXCLUDE (feed, period) FROM inserted_trips WHERE feed = 'fhv'
