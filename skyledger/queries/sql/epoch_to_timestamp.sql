SELECT id,
    make_timestamp(localtime_epoch * 1000000) AS localtime_utc,
    timezone(zones.name, to_timestamp(localtime_epoch)) AS localtime_local,
    make_timestamp(last_updated_epoch * 1000000) AS last_updated_utc,
    timezone(zones.name, to_timestamp(last_updated_epoch)) AS last_updated_local
FROM weather_data LEFT JOIN pg_timezone_names() zones ON zones.name = tz_id
