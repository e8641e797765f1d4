WITH requests AS (
    SELECT location_id, tick, q, if(aqi, 'yes', 'no') AS aqi
    FROM watch_list,
        (SELECT DISTINCT time_bucket(INTERVAL 30 MINUTE, polled_at) AS tick FROM current_responses)
    WHERE polled
), answers AS (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, polled_at) AS tick,
        row_number() OVER (PARTITION BY location_id, tick ORDER BY polled_at, poll_id) AS attempts
    FROM (SELECT DISTINCT * FROM current_responses)
), tried AS (
    SELECT requests.*, if(answers.http_status = 200, 1, 2)::BIGINT AS attempts
    FROM requests
    LEFT JOIN (FROM answers WHERE attempts = 1) answers USING (location_id, tick)
)
SELECT location_id, tick, q, aqi, attempts, coalesce(http_status = 200, false) AS ok,
    http_status, CASE WHEN ok THEN md5(body) END AS body_md5
FROM tried LEFT JOIN answers USING (location_id, tick, attempts)
