SELECT 'green' AS feed, * FROM green_history
UNION ALL
SELECT 'yellow' AS feed, * FROM yellow_history
