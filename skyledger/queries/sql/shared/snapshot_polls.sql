-- Every distinct poll as the snapshot table would take it: clocks parsed, lengths checked.
-- uses: parsed_polls
SELECT * EXCLUDE (weather_verdict) REPLACE (
    CASE
        WHEN verdict <> 'ok' THEN verdict
        WHEN "localtime" IS NULL OR last_updated IS NULL THEN 'bad_time'
        WHEN length(wind_dir) > 50 OR 255 < greatest(
            length(location_name), length(country), length(tz_id), length(condition_text)
        ) THEN 'too_long'
        ELSE 'ok'
    END AS verdict)
FROM (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match("localtime", '\d{4}-\d\d?-\d\d? \d\d?:\d\d?')
            AND "localtime" NOT LIKE '0000%' THEN try_strptime("localtime", '%Y-%m-%d %H:%M') END
            AS "localtime",
        CASE WHEN regexp_full_match(last_updated, '\d{4}-\d\d?-\d\d? \d\d?:\d\d?')
            AND last_updated NOT LIKE '0000%' THEN try_strptime(last_updated, '%Y-%m-%d %H:%M') END
            AS last_updated)
    FROM parsed_polls
)
