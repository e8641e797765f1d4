-- uses: snapshots, readings
SELECT s.id, s.location_name, s.last_updated, s.temperature_c, r.time_recorded,
    r.temp_c AS history_temp_c,
    CASE WHEN s.temperature_c BETWEEN -90 AND 60 AND r.temp_c BETWEEN -90 AND 60
        THEN s.temperature_c - r.temp_c END AS difference_c
FROM snapshots s
LEFT JOIN readings r
    ON r.name = s.location_name AND r.lat = s.lat AND r.lon = s.lon AND r.tz_id = s.tz_id
    AND r.time_recorded BETWEEN s.last_updated - INTERVAL 3 HOUR AND s.last_updated
QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY r.time_recorded DESC) = 1
