-- uses: districts, star_facts
WITH all_keys AS (
    SELECT 'transformed.dim_country' AS table_name, md5(coalesce(country, '')) AS row_key
    FROM (SELECT DISTINCT country FROM weather_daily)
    UNION ALL
    SELECT 'transformed.dim_district', district_id FROM districts
    UNION ALL
    SELECT 'transformed.fact_weather_data', id::VARCHAR FROM star_facts
)
SELECT table_name, count(row_key) AS row_count, 0::BIGINT AS missing_keys,
    count(*) FILTER (holders > 1) AS shared_keys, 0::BIGINT AS dangling_keys
FROM (
    SELECT 'transformed.' || unnest(['dim_country', 'dim_district', 'fact_weather_data'])
        AS table_name
)
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY table_name, row_key) AS holders FROM all_keys)
    USING (table_name)
GROUP BY table_name
