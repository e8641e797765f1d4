-- The rows of rain_next_hour, without the probability.
-- uses: readings
SELECT name, lat, lon, tz_id, time_recorded, precip_mm > 0 AS wet
FROM readings
SEMI JOIN (SELECT * REPLACE (time_recorded + INTERVAL 1 HOUR AS time_recorded) FROM readings)
    USING (name, lat, lon, tz_id, time_recorded)
WHERE time_recorded >= '2024-04-04' AND precip_mm >= 0
