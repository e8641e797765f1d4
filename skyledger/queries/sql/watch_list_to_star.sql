-- uses: raw_rows=requested_rows, star_facts
SELECT * FROM star_facts
