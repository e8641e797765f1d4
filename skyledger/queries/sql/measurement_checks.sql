SELECT name, lat, lon, tz_id, localtime_epoch, time,
    list_sort(list_distinct([
        CASE WHEN temp_c NOT BETWEEN -90 AND 60 THEN 'temp_c' END,
        CASE WHEN humidity NOT BETWEEN 0 AND 100 THEN 'humidity' END,
        CASE WHEN cloud NOT BETWEEN 0 AND 100 THEN 'cloud' END,
        CASE WHEN pressure_mb NOT BETWEEN 850 AND 1100 THEN 'pressure_mb' END,
        CASE WHEN wind_kph NOT BETWEEN 0 AND 410 THEN 'wind_kph' END,
        CASE WHEN wind_degree NOT BETWEEN 0 AND 360 THEN 'wind_degree' END,
        CASE WHEN precip_mm < 0 THEN 'precip_mm' END,
        CASE WHEN abs(temp_f - (1.8 * temp_c + 32)) > 0.25 THEN 'temp_units' END,
        CASE WHEN abs(wind_kph - 1.609344 * wind_mph) > 0.25 THEN 'wind_units' END
    ])) AS failed_rules
FROM weather_daily
WHERE len(failed_rules) > 0
