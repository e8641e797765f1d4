-- uses: readings
WITH skies AS (
    SELECT *, time_recorded::DATE AS dt, nullif(lower(trim(condition_text, ' ')), '') AS sky,
        count(sky) OVER (PARTITION BY name, lat, lon, tz_id, dt, sky) AS sky_readings
    FROM readings
)
SELECT name, lat, lon, tz_id, dt, count(*) AS readings,
    min(temp_c) FILTER (temp_c BETWEEN -90 AND 60) AS min_temp_c,
    max(temp_c) FILTER (temp_c BETWEEN -90 AND 60) AS max_temp_c,
    avg(temp_c) FILTER (temp_c BETWEEN -90 AND 60) AS mean_temp_c,
    avg(humidity) FILTER (humidity BETWEEN 0 AND 100) AS mean_humidity,
    max(wind_kph) FILTER (wind_kph BETWEEN 0 AND 410) AS max_wind_kph,
    sum(precip_mm) FILTER (precip_mm >= 0) AS total_precip_mm,
    first(sky ORDER BY sky_readings DESC, sky) AS main_condition
FROM skies
GROUP BY ALL
