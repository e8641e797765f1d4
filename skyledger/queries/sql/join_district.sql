-- uses: district_rows
SELECT district_id, temp_c, humidity, pressure_mb, wind_kph, condition_text, time_recorded
FROM district_rows
