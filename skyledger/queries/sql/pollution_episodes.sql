-- uses: snapshots
WITH marked AS (
    SELECT *, if(lag(us_epa_index) OVER place >= 3
        AND last_updated_epoch - lag(last_updated_epoch) OVER place <= 7200, 0, 1) AS opens
    FROM snapshots
    WHERE us_epa_index IS NOT NULL
    WINDOW place AS (PARTITION BY location_name, lat, lon, tz_id ORDER BY last_updated_epoch)
), numbered AS (
    SELECT *, sum(opens) OVER (
        PARTITION BY location_name, lat, lon, tz_id ORDER BY last_updated_epoch) AS episode
    FROM marked
    WHERE us_epa_index >= 3
)
SELECT location_name, lat, lon, tz_id, min(last_updated_epoch) AS from_epoch,
    max(last_updated_epoch) AS to_epoch, count(*) AS snapshots,
    max(us_epa_index) AS worst_us_epa_index, max(pm2_5) FILTER (pm2_5 >= 0) AS peak_pm2_5
FROM numbered
GROUP BY location_name, lat, lon, tz_id, episode
HAVING to_epoch - from_epoch >= 10800
