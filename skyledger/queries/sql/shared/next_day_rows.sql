-- The raw rows that the next day's run appends.
-- uses: fetched_hours
SELECT * EXCLUDE (origin) FROM fetched_hours WHERE origin.dt = '2024-04-15'
