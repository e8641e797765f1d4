-- The raw table. A statement about another one names that as `raw_rows=<relation>`.
SELECT * FROM weather_daily
