-- uses: history_verdicts
SELECT response_id,
    location ->> '$.name' AS name,
    location ->> '$.region' AS region,
    location ->> '$.country' AS country,
    try_cast(location ->> '$.lat' AS DOUBLE) AS lat,
    try_cast(location ->> '$.lon' AS DOUBLE) AS lon,
    location ->> '$.tz_id' AS tz_id,
    try_cast(location ->> '$.localtime_epoch' AS BIGINT) AS localtime_epoch,
    location ->> '$.localtime' AS "localtime",
    len(hour_list) AS hour_count
FROM history_verdicts
WHERE verdict = 'ok'
