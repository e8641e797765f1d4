SELECT DISTINCT name AS district, lat, lon, tz_id, country FROM weather_daily
