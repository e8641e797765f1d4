-- uses: star_facts
SELECT * FROM star_facts
