-- The raw rows that have a place and a valid time.
-- uses: timed_rows
SELECT * FROM timed_rows WHERE COLUMNS(['name', 'lat', 'lon', 'tz_id', 'time_recorded']) IS NOT NULL
