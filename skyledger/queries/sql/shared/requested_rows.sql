-- The raw rows of a backfill and of two runs on the next day, each with two attempts per request.
-- uses: fetched_hours
WITH turns AS (
    SELECT response_id, location_id, dt, http_status,
        row_number() OVER (PARTITION BY location_id, dt ORDER BY fetched_at, response_id) AS turn
    FROM history_responses
    WHERE location_id IN (SELECT location_id FROM watch_list WHERE active)
), landed AS (
    SELECT arg_min(response_id, turn)
    FROM turns
    WHERE http_status = 200
        AND (dt BETWEEN '2024-04-07' AND '2024-04-13' AND turn <= 2
            OR dt = '2024-04-15' AND turn <= 4)
    GROUP BY location_id, dt
), hour_keys AS (
    SELECT DISTINCT origin.response_id, origin.dt, unnest(json_keys(origin.entry)) AS hour_key
    FROM fetched_hours
    WHERE origin.response_id IN (FROM landed)
), refused AS (
    SELECT response_id
    FROM hour_keys
    WHERE hour_key <> 'region'
        AND hour_key NOT IN (SELECT hour_key FROM hour_keys WHERE dt < '2024-04-15')
)
SELECT * EXCLUDE (origin)
FROM fetched_hours
WHERE origin.response_id IN (FROM landed) AND origin.response_id NOT IN (FROM refused)
