-- The last stored version of each live reading.
SELECT * FROM weather_data
WHERE COLUMNS(['location_name', 'lat', 'lon', 'tz_id', 'last_updated_epoch']) IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY location_name, lat, lon, tz_id, last_updated_epoch)
