WITH clocks AS (
    SELECT id, 'localtime' AS clock_name, tz_id, "localtime" AS stored_time,
        localtime_epoch AS epoch
    FROM weather_data
    UNION ALL
    SELECT id, 'last_updated', tz_id, last_updated, last_updated_epoch FROM weather_data
)
SELECT id, clock_name, tz_id, stored_time,
    CASE WHEN epoch BETWEEN -62135596800 AND 253402300799
        THEN date_trunc('minute', timezone(zones.name, to_timestamp(epoch))) END AS expected_time,
    date_sub('second', expected_time, stored_time) AS drift_seconds
FROM clocks LEFT JOIN pg_timezone_names() zones ON zones.name = tz_id
WHERE coalesce(stored_time <> expected_time, true)
