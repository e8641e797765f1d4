-- uses: snapshot_polls
SELECT row_number() OVER (ORDER BY polled_at, poll_id) AS id,
    * EXCLUDE (poll_id, location_id, polled_at, deliveries, verdict)
FROM snapshot_polls
WHERE verdict = 'ok'
