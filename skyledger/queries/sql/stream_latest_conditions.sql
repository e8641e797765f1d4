-- uses: parsed_polls
SELECT location_name, lat, lon, tz_id, country, poll_id, last_updated_epoch,
    temperature_c, humidity, wind_kph, condition_text, pm2_5, us_epa_index
FROM parsed_polls
WHERE verdict = 'ok'
    AND COLUMNS(['location_name', 'lat', 'lon', 'tz_id', 'last_updated_epoch']) IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY location_name, lat, lon, tz_id
    ORDER BY last_updated_epoch DESC, polled_at DESC, poll_id DESC)
