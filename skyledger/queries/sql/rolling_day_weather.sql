-- uses: readings
SELECT name, lat, lon, tz_id, time_recorded, count(*) OVER last_day AS readings_24h,
    avg(temp_c) OVER last_day AS mean_temp_c_24h,
    min(temp_c) OVER last_day AS min_temp_c_24h,
    max(temp_c) OVER last_day AS max_temp_c_24h,
    sum(precip_mm) OVER last_day AS precip_mm_24h,
    pressure_mb - max(pressure_mb) OVER three_hours_ago AS pressure_change_3h
FROM (
    SELECT * REPLACE (
        if(temp_c BETWEEN -90 AND 60, temp_c, NULL) AS temp_c,
        if(pressure_mb BETWEEN 850 AND 1100, pressure_mb, NULL) AS pressure_mb,
        if(precip_mm >= 0, precip_mm, NULL) AS precip_mm)
    FROM readings
)
WINDOW place AS (PARTITION BY name, lat, lon, tz_id ORDER BY time_recorded),
    last_day AS (place RANGE INTERVAL 1439 MINUTE PRECEDING),
    three_hours_ago AS (place RANGE BETWEEN INTERVAL 3 HOUR PRECEDING AND INTERVAL 3 HOUR PRECEDING)
