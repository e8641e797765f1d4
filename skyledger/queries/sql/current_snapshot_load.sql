-- uses: snapshot_polls
SELECT * FROM weather_data
UNION ALL
SELECT
    (SELECT coalesce(max(id), 0) FROM weather_data)
        + row_number() OVER (ORDER BY polled_at, poll_id),
    * EXCLUDE (poll_id, location_id, polled_at, deliveries, verdict)
FROM snapshot_polls
WHERE verdict = 'ok'
