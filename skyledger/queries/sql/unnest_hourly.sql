-- uses: fetched_hours
SELECT * EXCLUDE (origin) FROM fetched_hours
