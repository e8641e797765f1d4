-- uses: readings
SELECT name, lat, lon, tz_id,
    ['N', 'NNE', 'NE', 'ENE', 'E', 'ESE', 'SE', 'SSE', 'S', 'SSW', 'SW', 'WSW', 'W', 'WNW', 'NW',
        'NNW', 'N'][1 + round(wind_degree / 22.5)::INTEGER] AS sector,
    count(*) AS readings,
    count(*) / sum(count(*)) OVER (PARTITION BY name, lat, lon, tz_id) AS share,
    avg(wind_kph) AS mean_wind_kph, max(wind_kph) AS max_wind_kph
FROM readings
WHERE wind_degree BETWEEN 0 AND 360 AND wind_kph BETWEEN 0 AND 410
GROUP BY name, lat, lon, tz_id, sector
