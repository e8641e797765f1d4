-- The rows of condition_text_fill, without the prediction.
-- uses: readings
SELECT name, lat, lon, tz_id, time_recorded, nullif(lower(trim(condition_text, ' ')), '') AS sky
FROM readings
WHERE sky IS NULL OR time_recorded >= '2024-04-04'
