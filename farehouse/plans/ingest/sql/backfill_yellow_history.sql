-- uses: yellow_inserts
SELECT * FROM yellow_history
UNION ALL
SELECT * FROM yellow_inserts
