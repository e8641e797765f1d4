-- uses: parsed_polls
SELECT *
    EXCLUDE (
        location_id, polled_at, deliveries, weather_verdict, verdict,
        co, no2, o3, so2, pm2_5, pm10, us_epa_index, gb_defra_index)
    REPLACE (
        CASE WHEN localtime_epoch BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(localtime_epoch * 1000000) END AS "localtime",
        CASE WHEN last_updated_epoch BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(last_updated_epoch * 1000000) END AS last_updated)
FROM parsed_polls
WHERE weather_verdict = 'ok'
