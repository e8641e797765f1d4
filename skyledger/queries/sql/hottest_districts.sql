-- uses: district_rows
SELECT country, time_recorded::DATE AS dt,
    row_number() OVER (PARTITION BY country, dt ORDER BY max(temp_c) DESC, name, lat, lon, tz_id)
        AS heat_rank,
    name AS district, lat, lon, tz_id, max(temp_c) AS max_temp_c
FROM district_rows
WHERE time_recorded IS NOT NULL AND temp_c BETWEEN -90 AND 60
GROUP BY country, dt, name, lat, lon, tz_id
QUALIFY heat_rank <= 3
