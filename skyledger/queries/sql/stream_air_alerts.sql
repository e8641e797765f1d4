-- uses: parsed_polls
WITH stretches AS (
    -- Each poll with good air closes a stretch, and a stretch holds at most one alert.
    SELECT location_id, poll_id, polled_at, us_epa_index,
        count(*) FILTER (us_epa_index <= 2) OVER (
            PARTITION BY location_id ORDER BY polled_at DESC, poll_id DESC) AS stretch
    FROM parsed_polls
    WHERE verdict = 'ok' AND us_epa_index IS NOT NULL
), alerted AS (
    SELECT * FROM stretches
    QUALIFY 4 <= max(us_epa_index) OVER (
        PARTITION BY location_id, stretch ORDER BY polled_at, poll_id)
)
SELECT location_id, first(poll_id ORDER BY polled_at, poll_id) AS raised_poll_id,
    min(polled_at) AS raised_at, max(polled_at) FILTER (us_epa_index <= 2) AS cleared_at,
    count(*) FILTER (us_epa_index > 2) AS polls, max(us_epa_index) AS worst_index
FROM alerted
GROUP BY location_id, stretch
