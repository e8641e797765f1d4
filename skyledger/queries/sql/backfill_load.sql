-- uses: backfilled_rows
SELECT * FROM backfilled_rows
