-- uses: raw_rows=fetched_hours, placed_rows, districts
SELECT district_id, time_recorded, origin.response_id,
    temp_c, humidity, pressure_mb, wind_kph, condition_text
FROM placed_rows JOIN districts USING (name, lat, lon, tz_id, country)
QUALIFY 1 = row_number() OVER (
    PARTITION BY district_id, time_recorded
    ORDER BY origin.fetched_at DESC, origin.response_id DESC, origin.list_position DESC)
