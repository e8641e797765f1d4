-- The stored raw rows and those of all history responses.
-- uses: fetched_hours
SELECT *, false AS is_new FROM weather_daily
UNION ALL
SELECT * EXCLUDE (origin), true FROM fetched_hours
