-- uses: raw_rows=extended_rows, timed_rows
SELECT name, lat, lon, tz_id, country,
    temp_c, humidity, pressure_mb, wind_kph, condition_text, time_recorded
FROM timed_rows
