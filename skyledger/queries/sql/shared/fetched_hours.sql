-- One raw row per hour of every usable history response, behind where it came from.
-- uses: history_verdicts
SELECT
    struct_pack(response_id, location_id, dt, fetched_at, list_position, entry) AS origin,
    location ->> '$.name' AS name,
    location ->> '$.region' AS region,
    location ->> '$.country' AS country,
    try_cast(location ->> '$.lat' AS DOUBLE) AS lat,
    try_cast(location ->> '$.lon' AS DOUBLE) AS lon,
    location ->> '$.tz_id' AS tz_id,
    try_cast(location ->> '$.localtime_epoch' AS BIGINT) AS localtime_epoch,
    location ->> '$.localtime' AS "localtime",
    entry ->> '$.time' AS time,
    try_cast(entry ->> '$.temp_c' AS DOUBLE) AS temp_c,
    try_cast(entry ->> '$.temp_f' AS DOUBLE) AS temp_f,
    entry ->> '$.condition.text' AS condition_text,
    entry ->> '$.condition.icon' AS condition_icon,
    try_cast(entry ->> '$.wind_mph' AS DOUBLE) AS wind_mph,
    try_cast(entry ->> '$.wind_kph' AS DOUBLE) AS wind_kph,
    try_cast(entry ->> '$.wind_degree' AS BIGINT) AS wind_degree,
    entry ->> '$.wind_dir' AS wind_dir,
    try_cast(entry ->> '$.pressure_mb' AS DOUBLE) AS pressure_mb,
    try_cast(entry ->> '$.pressure_in' AS DOUBLE) AS pressure_in,
    try_cast(entry ->> '$.precip_mm' AS DOUBLE) AS precip_mm,
    try_cast(entry ->> '$.precip_in' AS DOUBLE) AS precip_in,
    try_cast(entry ->> '$.snow_cm' AS DOUBLE) AS snow_cm,
    try_cast(entry ->> '$.humidity' AS BIGINT) AS humidity,
    try_cast(entry ->> '$.cloud' AS BIGINT) AS cloud,
    try_cast(entry ->> '$.feelslike_c' AS DOUBLE) AS feelslike_c,
    try_cast(entry ->> '$.feelslike_f' AS DOUBLE) AS feelslike_f,
    try_cast(entry ->> '$.windchill_c' AS DOUBLE) AS windchill_c,
    try_cast(entry ->> '$.windchill_f' AS DOUBLE) AS windchill_f,
    try_cast(entry ->> '$.heatindex_c' AS DOUBLE) AS heatindex_c,
    try_cast(entry ->> '$.heatindex_f' AS DOUBLE) AS heatindex_f,
    try_cast(entry ->> '$.dewpoint_c' AS DOUBLE) AS dewpoint_c,
    try_cast(entry ->> '$.dewpoint_f' AS DOUBLE) AS dewpoint_f,
    try_cast(entry ->> '$.will_it_rain' AS BIGINT) AS will_it_rain,
    try_cast(entry ->> '$.chance_of_rain' AS BIGINT) AS chance_of_rain,
    try_cast(entry ->> '$.will_it_snow' AS BIGINT) AS will_it_snow,
    try_cast(entry ->> '$.chance_of_snow' AS BIGINT) AS chance_of_snow,
    try_cast(entry ->> '$.vis_km' AS DOUBLE) AS vis_km,
    try_cast(entry ->> '$.vis_miles' AS DOUBLE) AS vis_miles,
    try_cast(entry ->> '$.gust_mph' AS DOUBLE) AS gust_mph,
    try_cast(entry ->> '$.gust_kph' AS DOUBLE) AS gust_kph,
    try_cast(entry ->> '$.uv' AS DOUBLE) AS uv
FROM (
    SELECT * EXCLUDE (hour_list),
        unnest(hour_list) AS entry, generate_subscripts(hour_list, 1) AS list_position
    FROM history_verdicts
    WHERE verdict = 'ok'
)
