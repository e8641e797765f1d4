-- uses: snapshot_polls
WITH turns AS (
    SELECT poll_id, location_id, http_status, time_bucket(INTERVAL 30 MINUTE, polled_at) AS tick,
        row_number() OVER (PARTITION BY location_id, tick ORDER BY polled_at, poll_id) AS turn
    FROM (SELECT DISTINCT * FROM current_responses)
), landed AS (
    SELECT arg_min(poll_id, turn) AS poll_id, tick, aqi
    FROM turns JOIN watch_list USING (location_id)
    WHERE polled AND http_status = 200 AND turn <= 2
    GROUP BY location_id, tick, aqi
)
SELECT row_number() OVER (ORDER BY tick, location_id) AS id,
    snapshot_polls.* EXCLUDE (poll_id, location_id, polled_at, deliveries, verdict) REPLACE (
        if(aqi, co, NULL) AS co, if(aqi, no2, NULL) AS no2, if(aqi, o3, NULL) AS o3,
        if(aqi, so2, NULL) AS so2, if(aqi, pm2_5, NULL) AS pm2_5, if(aqi, pm10, NULL) AS pm10,
        if(aqi, us_epa_index, NULL) AS us_epa_index,
        if(aqi, gb_defra_index, NULL) AS gb_defra_index)
FROM snapshot_polls JOIN landed USING (poll_id)
WHERE verdict = 'ok'
