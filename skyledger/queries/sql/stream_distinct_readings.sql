-- uses: parsed_polls
SELECT DISTINCT location_name, lat, lon, tz_id, last_updated_epoch,
    temperature_c, humidity, pressure_mb, wind_kph, condition_text, pm2_5
FROM parsed_polls
WHERE verdict = 'ok'
    AND COLUMNS(['location_name', 'lat', 'lon', 'tz_id', 'last_updated_epoch']) IS NOT NULL
