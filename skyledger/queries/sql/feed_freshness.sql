-- uses: history_verdicts, parsed_polls
WITH calls AS (
    SELECT 'history' AS feed, location_id, fetched_at AS called_at, verdict FROM history_verdicts
    UNION ALL
    SELECT 'current', location_id, polled_at, verdict FROM parsed_polls
), watched AS (
    SELECT 'history' AS feed, location_id, q FROM watch_list WHERE active
    UNION ALL
    SELECT 'current', location_id, q FROM watch_list WHERE polled
)
SELECT feed, location_id, q, max(called_at) FILTER (verdict = 'ok') AS last_usable_at,
    date_diff('second', last_usable_at, max(last_call)) AS lag_seconds
FROM watched
LEFT JOIN calls USING (feed, location_id)
LEFT JOIN (SELECT feed, max(called_at) AS last_call FROM calls GROUP BY feed) USING (feed)
GROUP BY feed, location_id, q
