-- uses: snapshot_polls
SELECT * EXCLUDE (location_id, polled_at, deliveries, verdict)
FROM snapshot_polls
WHERE verdict = 'ok'
