-- Every history response with its verdict, its location and the hours of its first forecast day.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM history_responses
), parts AS (
    SELECT *,
        document -> '$.location' AS location,
        json_type(document, '$.forecast.forecastday[0].hour') AS list_kind,
        json_extract(document, '$.forecast.forecastday[0].hour[*]') AS hour_list
    FROM documents
), numbers AS (
    SELECT *,
        json_extract(location, ['$.localtime_epoch']) || flatten([json_extract(h, [
            '$.wind_degree', '$.humidity', '$.cloud', '$.will_it_rain', '$.chance_of_rain',
            '$.will_it_snow', '$.chance_of_snow'
        ]) FOR h IN hour_list]) AS integers,
        json_extract(location, ['$.lat', '$.lon']) || flatten([json_extract(h, [
            '$.temp_c', '$.temp_f', '$.wind_mph', '$.wind_kph', '$.pressure_mb',
            '$.pressure_in', '$.precip_mm', '$.precip_in', '$.snow_cm', '$.feelslike_c',
            '$.feelslike_f', '$.windchill_c', '$.windchill_f', '$.heatindex_c', '$.heatindex_f',
            '$.dewpoint_c', '$.dewpoint_f', '$.vis_km', '$.vis_miles', '$.gust_mph',
            '$.gust_kph', '$.uv'
        ]) FOR h IN hour_list]) AS doubles
    FROM parts
)
SELECT response_id, location_id, dt, fetched_at, location, hour_list,
    CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN json_type(location) IS DISTINCT FROM 'OBJECT' THEN 'no_location'
        WHEN list_kind IS DISTINCT FROM 'ARRAY'
            OR len([h FOR h IN hour_list IF json_type(h) IS DISTINCT FROM 'OBJECT']) > 0
            THEN 'no_hours'
        WHEN len([v FOR v IN integers IF v <> 'null' AND NOT (
                json_type(v) IN ('BIGINT', 'UBIGINT') AND try_cast(v AS BIGINT) IS NOT NULL)]) > 0
            OR len([v FOR v IN doubles
                IF json_type(v) NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')]) > 0
            THEN 'wrong_type'
        ELSE 'ok'
    END AS verdict
FROM numbers
