-- The stored raw table after the next day's run.
-- uses: next_day_rows
SELECT * FROM weather_daily UNION ALL SELECT * FROM next_day_rows
