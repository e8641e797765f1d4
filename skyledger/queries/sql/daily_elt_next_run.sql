-- uses: raw_rows=extended_rows, star_facts
SELECT * FROM star_facts
