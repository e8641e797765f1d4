WITH requests AS (
    SELECT location_id, q, DATE '2024-04-14' - unnest(range(1, 8))::INTEGER AS dt
    FROM watch_list
    WHERE active
), answers AS (
    SELECT *,
        row_number() OVER (PARTITION BY location_id, dt ORDER BY fetched_at, response_id)
            AS attempts
    FROM history_responses
), tried AS (
    SELECT requests.*, if(answers.http_status = 200, 1, 2)::BIGINT AS attempts
    FROM requests
    LEFT JOIN (FROM answers WHERE attempts = 1) answers USING (location_id, dt)
)
SELECT location_id, dt::VARCHAR AS dt, q, attempts, coalesce(http_status = 200, false) AS ok,
    http_status, CASE WHEN ok THEN md5(body) END AS body_md5
FROM tried LEFT JOIN answers USING (location_id, dt, attempts)
