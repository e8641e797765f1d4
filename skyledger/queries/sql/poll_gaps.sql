WITH ticks AS (
    SELECT DISTINCT location_name, lat, lon, tz_id, floor(localtime_epoch / 1800)::BIGINT AS tick
    FROM weather_data
    WHERE COLUMNS(['location_name', 'lat', 'lon', 'tz_id', 'localtime_epoch']) IS NOT NULL
)
SELECT location_name, lat, lon, tz_id, (tick + 1) * 1800 AS from_epoch,
    lead(tick) OVER place * 1800 AS to_epoch, lead(tick) OVER place - tick - 1 AS missed_ticks
FROM ticks
WINDOW place AS (PARTITION BY location_name, lat, lon, tz_id ORDER BY tick)
QUALIFY missed_ticks > 0
