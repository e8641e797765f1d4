-- uses: history_verdicts, fetched_hours
WITH requests AS (
    SELECT location_id, dt, count(*) AS responses,
        arg_max(response_id, (fetched_at, response_id)) FILTER (verdict = 'ok') AS response_id
    FROM history_verdicts
    GROUP BY ALL
)
SELECT requests.*, count(origin) AS stored_rows, max(temp_c) AS max_temp_c
FROM requests LEFT JOIN fetched_hours ON origin.response_id = requests.response_id
GROUP BY ALL
