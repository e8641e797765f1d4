-- uses: raw_rows=backfilled_rows, star_facts
SELECT * FROM star_facts
