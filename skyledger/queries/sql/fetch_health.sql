-- uses: service_calls
SELECT feed, called_at::DATE AS call_date, count(*) AS calls,
    count(*) FILTER (http_status = 200) AS succeeded,
    count(*) FILTER (http_status = 429) AS throttled,
    count(*) FILTER (http_status IS NULL) AS unanswered,
    count(*) FILTER (http_status NOT IN (200, 429)) AS failed,
    count(DISTINCT location_id) AS searches,
    count(DISTINCT location_id) - count(DISTINCT location_id) FILTER (http_status = 200)
        AS searches_without_success
FROM service_calls
GROUP BY ALL
