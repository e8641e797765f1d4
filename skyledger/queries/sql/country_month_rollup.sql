-- uses: district_rows
SELECT ['month', 'country', 'total'][1 + grouping(country) + grouping(month_start)] AS grain,
    country, month_start, count(*) AS facts,
    count(DISTINCT (name, lat, lon, tz_id, country)) AS districts,
    avg(temp_c) FILTER (temp_c BETWEEN -90 AND 60) AS mean_temp_c,
    min(temp_c) FILTER (temp_c BETWEEN -90 AND 60) AS min_temp_c,
    max(temp_c) FILTER (temp_c BETWEEN -90 AND 60) AS max_temp_c
FROM (SELECT *, date_trunc('month', time_recorded)::DATE AS month_start FROM district_rows)
WHERE time_recorded IS NOT NULL
GROUP BY ROLLUP (country, month_start)
