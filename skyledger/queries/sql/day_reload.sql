-- uses: timed_rows, fetched_hours
WITH chosen AS (
    SELECT *, origin.dt AS dt
    FROM fetched_hours
    WHERE COLUMNS(['name', 'lat', 'lon', 'tz_id']) IS NOT NULL
    QUALIFY 1 = rank() OVER (
        PARTITION BY name, lat, lon, tz_id, origin.dt
        ORDER BY origin.fetched_at DESC, origin.response_id DESC)
)
SELECT * EXCLUDE (time_recorded, dt)
FROM (SELECT *, time_recorded::DATE AS dt FROM timed_rows)
ANTI JOIN chosen USING (name, lat, lon, tz_id, dt)
UNION ALL
SELECT * EXCLUDE (origin, dt)
FROM chosen
WHERE dt = CASE WHEN regexp_full_match(time, '\d{4}-\d\d?-\d\d? \d\d?:\d\d?')
    AND time NOT LIKE '0000%' THEN try_strptime(time, '%Y-%m-%d %H:%M') END::DATE
