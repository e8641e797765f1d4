-- uses: readings
WITH known AS (
    SELECT name, lat, lon, tz_id, time_recorded, temp_c, lead(temp_c) OVER place AS next_c,
        date_diff('hour', time_recorded, lead(time_recorded) OVER place) AS apart
    FROM readings
    WHERE temp_c BETWEEN -90 AND 60 AND minute(time_recorded) = 0
    WINDOW place AS (PARTITION BY name, lat, lon, tz_id ORDER BY time_recorded)
)
SELECT name, lat, lon, tz_id, time_recorded, temp_c, false AS interpolated FROM known
UNION ALL
SELECT name, lat, lon, tz_id, time_recorded + step * INTERVAL 1 HOUR,
    temp_c + (next_c - temp_c) * step / apart, true
FROM (SELECT *, unnest(range(1, apart)) AS step FROM known WHERE apart <= 7)
