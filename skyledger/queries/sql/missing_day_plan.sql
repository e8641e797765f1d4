-- uses: placed_rows
WITH present AS (
    SELECT name, lat, lon, tz_id, time_recorded::DATE AS dt,
        list(DISTINCT hour(time_recorded)) AS seen
    FROM placed_rows
    GROUP BY ALL
), spans AS (
    SELECT name, lat, lon, tz_id,
        unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt
    FROM present
    GROUP BY name, lat, lon, tz_id
)
SELECT name, lat, lon, tz_id, dt, coalesce(len(seen), 0) AS hours_present,
    [h FOR h IN range(24) IF NOT list_contains(coalesce(seen, []), h)] AS missing_hours
FROM spans LEFT JOIN present USING (name, lat, lon, tz_id, dt)
WHERE hours_present < 24
