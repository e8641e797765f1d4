-- Tries every meridian of the nearby parallels, where the job works out which ones are in reach.
-- uses: readings
WITH days AS (
    SELECT name, lat, lon, tz_id, time_recorded::DATE AS dt, avg(temp_c) AS temp_c
    FROM readings
    WHERE temp_c BETWEEN -90 AND 60 AND abs(lat) <= 90 AND abs(lon) <= 180
    GROUP BY ALL
), reach AS (
    SELECT lat, lon, parallel / 4 AS grid_lat, meridian / 4 AS grid_lon,
        2 * 6371 * asin(least(1, sqrt(
            sin(radians(grid_lat - lat) / 2) ** 2
            + cos(radians(lat)) * cos(radians(grid_lat)) * sin(radians(grid_lon - lon) / 2) ** 2
        ))) AS km
    FROM (SELECT DISTINCT lat, lon FROM days)
    JOIN range(-360, 361) parallels(parallel) ON abs(parallel / 4 - lat) < 1
    CROSS JOIN range(-720, 720) meridians(meridian)
)
SELECT grid_lat, grid_lon, dt, count(*) AS places,
    sum(temp_c / greatest(km, 1) ** 2) / sum(1 / greatest(km, 1) ** 2) AS mean_temp_c
FROM days JOIN reach USING (lat, lon)
WHERE round(1000 * km) <= 50000
GROUP BY ALL
