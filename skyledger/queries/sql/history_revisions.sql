-- uses: raw_rows=pooled_rows, placed_rows
SELECT name, lat, lon, tz_id, time_recorded, count(DISTINCT localtime_epoch) AS answers,
    min(localtime_epoch) AS first_epoch,
    first(temp_c ORDER BY localtime_epoch, temp_c DESC) AS first_temp_c,
    max(localtime_epoch) AS last_epoch,
    first(temp_c ORDER BY localtime_epoch DESC, temp_c DESC) AS last_temp_c
FROM placed_rows
WHERE localtime_epoch IS NOT NULL AND temp_c BETWEEN -90 AND 60
GROUP BY ALL
HAVING first_temp_c <> last_temp_c
