-- uses: snapshots
WITH counted AS (
    SELECT country, if(COLUMNS(['co', 'no2', 'o3', 'so2', 'pm2_5', 'pm10']) >= 0,
            COLUMNS(['co', 'no2', 'o3', 'so2', 'pm2_5', 'pm10']), NULL),
        if(temperature_c BETWEEN -90 AND 60, temperature_c, NULL) AS temperature_c,
        if(humidity BETWEEN 0 AND 100, humidity::DOUBLE, NULL) AS humidity,
        if(wind_kph BETWEEN 0 AND 410, wind_kph, NULL) AS wind_kph,
        if(precip_mm >= 0, precip_mm, NULL) AS precip_mm
    FROM snapshots
)
SELECT country, pollutant, weather_field, count(x + y) AS pairs,
    CASE WHEN count(DISTINCT x) FILTER (y IS NOT NULL) > 1
        AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1 THEN corr(x, y) END AS correlation
FROM counted
UNPIVOT INCLUDE NULLS (x FOR pollutant IN (co, no2, o3, so2, pm2_5, pm10))
UNPIVOT INCLUDE NULLS (y FOR weather_field IN (temperature_c, humidity, wind_kph, precip_mm))
GROUP BY ALL
