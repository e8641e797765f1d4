-- uses: raw_rows=pooled_rows, district_rows
SELECT
    row_number() OVER (
        ORDER BY is_new, time_recorded, district_id,
            temp_c, humidity, pressure_mb, wind_kph, condition_text
    ) AS id,
    district_id, temp_c, humidity, pressure_mb, wind_kph, condition_text, time_recorded, is_new
FROM district_rows
LEFT JOIN (SELECT DISTINCT name, lat, lon, tz_id, country, true AS was_known FROM weather_daily)
    USING (name, lat, lon, tz_id, country)
WHERE is_new OR was_known
