-- uses: backfilled_rows, next_day_rows
SELECT * FROM backfilled_rows UNION ALL SELECT * FROM next_day_rows
