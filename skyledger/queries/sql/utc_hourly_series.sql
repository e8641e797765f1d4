-- uses: readings
WITH instants AS (
    -- Every quarter hour within a day's offset at which the zone's clocks showed that time.
    SELECT tz_id, time_recorded, min(instant) AS time_utc, count(*) AS occurrences
    FROM (
        SELECT *, time_recorded + unnest(range(-60, 61)) * INTERVAL 15 MINUTE AS instant
        FROM (
            SELECT DISTINCT zones.name AS tz_id, time_recorded
            FROM readings JOIN pg_timezone_names() zones ON zones.name = readings.tz_id
        )
    )
    WHERE timezone(tz_id, timezone('UTC', instant)) = time_recorded
    GROUP BY ALL
)
SELECT name, lat, lon, tz_id, time_recorded, time_utc,
    date_sub('minute', time_utc, time_recorded) AS offset_minutes,
    CASE
        WHEN tz_id NOT IN (SELECT name FROM pg_timezone_names()) THEN 'unknown_zone'
        ELSE ['skipped', 'ok', 'repeated'][1 + coalesce(occurrences, 0)]
    END AS clock_state,
    temp_c
FROM readings LEFT JOIN instants USING (tz_id, time_recorded)
