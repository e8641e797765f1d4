-- The numbered facts.
-- uses: district_rows
SELECT
    row_number() OVER (
        ORDER BY time_recorded, district_id, temp_c, humidity, pressure_mb, wind_kph, condition_text
    ) AS id,
    district_id, temp_c, humidity, pressure_mb, wind_kph, condition_text, time_recorded
FROM district_rows
