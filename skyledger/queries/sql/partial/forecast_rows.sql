-- The rows of temperature_forecast, without the prediction.
-- uses: readings
WITH kept AS (FROM readings WHERE temp_c BETWEEN -90 AND 60)
SELECT name, lat, lon, tz_id, time_recorded, kept.temp_c, earlier.temp_c AS day_before_c
FROM kept
JOIN (SELECT * REPLACE (time_recorded + INTERVAL 24 HOUR AS time_recorded) FROM kept) earlier
    USING (name, lat, lon, tz_id, time_recorded)
WHERE time_recorded >= '2024-04-04'
