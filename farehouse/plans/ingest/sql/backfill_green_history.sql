-- uses: inserted_trips
SELECT * FROM green_history
UNION ALL
SELECT * EXCLUDE (feed, period) FROM inserted_trips WHERE feed = 'green'
