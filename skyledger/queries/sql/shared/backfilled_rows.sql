-- The raw rows of a first run.
-- uses: fetched_hours
SELECT * EXCLUDE (origin) FROM fetched_hours WHERE origin.dt BETWEEN '2024-04-07' AND '2024-04-13'
