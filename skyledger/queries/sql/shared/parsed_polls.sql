-- Every distinct poll with its body's columns, and its verdict with and without air quality.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM (SELECT *, count(*) AS deliveries FROM current_responses GROUP BY ALL)
), faults AS (
    SELECT *,
        len([v FOR v IN json_extract(document, [
            '$.location.localtime_epoch', '$.current.condition.code', '$.current.wind_degree',
            '$.current.humidity', '$.current.cloud', '$.current.last_updated_epoch'
        ]) IF v <> 'null' AND NOT (
            json_type(v) IN ('BIGINT', 'UBIGINT') AND try_cast(v AS BIGINT) IS NOT NULL)])
        + len([v FOR v IN json_extract(document, [
            '$.location.lat', '$.location.lon', '$.current.temp_c', '$.current.temp_f',
            '$.current.wind_mph', '$.current.wind_kph', '$.current.pressure_mb',
            '$.current.precip_mm', '$.current.feelslike_c', '$.current.feelslike_f',
            '$.current.windchill_c', '$.current.windchill_f', '$.current.heatindex_c',
            '$.current.heatindex_f', '$.current.dewpoint_c', '$.current.dewpoint_f',
            '$.current.vis_km', '$.current.vis_miles', '$.current.uv', '$.current.gust_mph',
            '$.current.gust_kph'
        ]) IF json_type(v) NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')]) > 0 AS weather_mistyped,
        len([v FOR v IN json_extract(document, [
            '$.current.air_quality."us-epa-index"', '$.current.air_quality."gb-defra-index"'
        ]) IF v <> 'null' AND NOT (
            json_type(v) IN ('BIGINT', 'UBIGINT') AND try_cast(v AS BIGINT) IS NOT NULL)])
        + len([v FOR v IN json_extract(document, [
            '$.current.air_quality.co', '$.current.air_quality.no2', '$.current.air_quality.o3',
            '$.current.air_quality.so2', '$.current.air_quality.pm2_5',
            '$.current.air_quality.pm10'
        ]) IF json_type(v) NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')]) > 0 AS air_mistyped
    FROM documents
)
SELECT poll_id, location_id, polled_at, deliveries,
    CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN json_type(document, '$.location') IS DISTINCT FROM 'OBJECT' THEN 'no_location'
        WHEN json_type(document, '$.current') IS DISTINCT FROM 'OBJECT' THEN 'no_current'
        WHEN weather_mistyped THEN 'wrong_type'
        ELSE 'ok'
    END AS weather_verdict,
    if(weather_verdict = 'ok' AND air_mistyped, 'wrong_type', weather_verdict) AS verdict,
    document ->> '$.location.name' AS location_name,
    document ->> '$.location.country' AS country,
    try_cast(document ->> '$.location.lat' AS DOUBLE) AS lat,
    try_cast(document ->> '$.location.lon' AS DOUBLE) AS lon,
    document ->> '$.location.tz_id' AS tz_id,
    try_cast(document ->> '$.location.localtime_epoch' AS BIGINT) AS localtime_epoch,
    document ->> '$.location.localtime' AS "localtime",
    try_cast(document ->> '$.current.temp_c' AS DOUBLE) AS temperature_c,
    try_cast(document ->> '$.current.temp_f' AS DOUBLE) AS temperature_f,
    document ->> '$.current.condition.text' AS condition_text,
    try_cast(document ->> '$.current.condition.code' AS BIGINT) AS condition_code,
    try_cast(document ->> '$.current.wind_mph' AS DOUBLE) AS wind_mph,
    try_cast(document ->> '$.current.wind_kph' AS DOUBLE) AS wind_kph,
    try_cast(document ->> '$.current.wind_degree' AS BIGINT) AS wind_degree,
    document ->> '$.current.wind_dir' AS wind_dir,
    try_cast(document ->> '$.current.pressure_mb' AS DOUBLE) AS pressure_mb,
    try_cast(document ->> '$.current.precip_mm' AS DOUBLE) AS precip_mm,
    try_cast(document ->> '$.current.humidity' AS BIGINT) AS humidity,
    try_cast(document ->> '$.current.cloud' AS BIGINT) AS cloud,
    try_cast(document ->> '$.current.feelslike_c' AS DOUBLE) AS feelslike_c,
    try_cast(document ->> '$.current.feelslike_f' AS DOUBLE) AS feelslike_f,
    try_cast(document ->> '$.current.windchill_c' AS DOUBLE) AS windchill_c,
    try_cast(document ->> '$.current.windchill_f' AS DOUBLE) AS windchill_f,
    try_cast(document ->> '$.current.heatindex_c' AS DOUBLE) AS heatindex_c,
    try_cast(document ->> '$.current.heatindex_f' AS DOUBLE) AS heatindex_f,
    try_cast(document ->> '$.current.dewpoint_c' AS DOUBLE) AS dewpoint_c,
    try_cast(document ->> '$.current.dewpoint_f' AS DOUBLE) AS dewpoint_f,
    try_cast(document ->> '$.current.vis_km' AS DOUBLE) AS vis_km,
    try_cast(document ->> '$.current.vis_miles' AS DOUBLE) AS vis_miles,
    try_cast(document ->> '$.current.uv' AS DOUBLE) AS uv,
    try_cast(document ->> '$.current.gust_mph' AS DOUBLE) AS gust_mph,
    try_cast(document ->> '$.current.gust_kph' AS DOUBLE) AS gust_kph,
    try_cast(document ->> '$.current.last_updated_epoch' AS BIGINT) AS last_updated_epoch,
    document ->> '$.current.last_updated' AS last_updated,
    try_cast(document ->> '$.current.air_quality.co' AS DOUBLE) AS co,
    try_cast(document ->> '$.current.air_quality.no2' AS DOUBLE) AS no2,
    try_cast(document ->> '$.current.air_quality.o3' AS DOUBLE) AS o3,
    try_cast(document ->> '$.current.air_quality.so2' AS DOUBLE) AS so2,
    try_cast(document ->> '$.current.air_quality.pm2_5' AS DOUBLE) AS pm2_5,
    try_cast(document ->> '$.current.air_quality.pm10' AS DOUBLE) AS pm10,
    try_cast(document ->> '$.current.air_quality."us-epa-index"' AS BIGINT) AS us_epa_index,
    try_cast(document ->> '$.current.air_quality."gb-defra-index"' AS BIGINT) AS gb_defra_index
FROM faults
