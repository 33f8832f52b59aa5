-- uses: cleaned_trips
SELECT * EXCLUDE (feed) FROM cleaned_trips WHERE feed = 'green'
