WITH marked AS (
    SELECT *, if(polled_at <= lag(polled_at) OVER (
        PARTITION BY location_id ORDER BY polled_at) + INTERVAL 45 MINUTE, 0, 1) AS opens
    FROM (SELECT DISTINCT * FROM current_responses WHERE http_status = 200)
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY location_id ORDER BY polled_at) AS session_no
    FROM marked
)
SELECT location_id, q, min(polled_at) AS first_poll_at, max(polled_at) AS last_poll_at,
    count(*) AS polls, count(*) FILTER (landed_at > polled_at + INTERVAL 30 MINUTE) AS late_polls
FROM numbered LEFT JOIN watch_list USING (location_id)
GROUP BY location_id, q, session_no
