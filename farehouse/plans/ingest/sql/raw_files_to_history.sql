-- uses: backfill_green_history
SELECT * FROM backfill_green_history
