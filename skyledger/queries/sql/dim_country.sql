SELECT DISTINCT md5(coalesce(country, '')) AS country_id, country FROM weather_daily
