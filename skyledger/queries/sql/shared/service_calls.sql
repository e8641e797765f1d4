-- One row per call to the service, of either feed.
SELECT 'history' AS feed, response_id AS call_id, fetched_at AS called_at,
    location_id, http_status, body
FROM history_responses
UNION
SELECT 'current', poll_id, polled_at, location_id, http_status, body FROM current_responses
