-- uses: snapshot_polls
SELECT poll_id, location_id, deliveries, verdict FROM snapshot_polls
