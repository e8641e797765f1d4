-- uses: readings
SELECT name, lat, lon, tz_id, min(time_recorded) AS first_time, max(time_recorded) AS last_time,
    count(*) AS wet_hours, sum(precip_mm) AS total_precip_mm, max(precip_mm) AS peak_precip_mm
FROM (
    SELECT *, time_recorded - INTERVAL 1 HOUR * row_number() OVER (
        PARTITION BY name, lat, lon, tz_id ORDER BY time_recorded) AS spell
    FROM readings
    WHERE precip_mm > 0 AND minute(time_recorded) = 0
)
GROUP BY name, lat, lon, tz_id, spell
