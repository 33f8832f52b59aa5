-- uses: backfill_green_history, backfill_yellow_history
WITH green_history AS (SELECT * FROM backfill_green_history),
yellow_history AS (SELECT * FROM backfill_yellow_history)
SELECT * FROM (
-- include: monthly_zone_revenue
)
