WITH states AS (
    SELECT name, lat, lon, tz_id, localtime_epoch, country, region
    FROM weather_daily
    WHERE COLUMNS(['name', 'lat', 'lon', 'tz_id', 'localtime_epoch']) IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY name, lat, lon, tz_id, localtime_epoch ORDER BY country DESC, region DESC)
), changes AS (
    SELECT * FROM states
    WINDOW place AS (PARTITION BY name, lat, lon, tz_id ORDER BY localtime_epoch)
    QUALIFY row_number() OVER place = 1
        OR country IS DISTINCT FROM lag(country) OVER place
        OR region IS DISTINCT FROM lag(region) OVER place
)
SELECT name, lat, lon, tz_id, row_number() OVER place AS version_no, country, region,
    localtime_epoch AS from_epoch, lead(localtime_epoch) OVER place AS to_epoch,
    to_epoch IS NULL AS is_current
FROM changes
WINDOW place AS (PARTITION BY name, lat, lon, tz_id ORDER BY localtime_epoch)
