WITH places AS (
    SELECT name, lat, lon, tz_id, count(DISTINCT country) AS countries
    FROM weather_daily
    GROUP BY ALL
)
SELECT country, count(*) AS raw_rows,
    count(*) FILTER (countries IS NULL) AS no_place,
    count(*) FILTER (countries = 0) AS no_district,
    count(*) FILTER (countries = 1) AS matched_once,
    count(*) FILTER (countries > 1) AS multiplied,
    coalesce(sum(countries), 0)::BIGINT AS fact_rows
FROM weather_daily LEFT JOIN places USING (name, lat, lon, tz_id)
GROUP BY country
