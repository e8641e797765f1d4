-- The distance between every two places on the globe, and from each to itself.
WITH places AS (
    SELECT struct_pack(name, lat, lon, tz_id) AS place, count(*) AS row_count
    FROM weather_daily
    WHERE name IS NOT NULL AND tz_id IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
    GROUP BY ALL
)
SELECT a.place, b.place AS other, a.row_count,
    2 * 6371 * asin(least(1, sqrt(
        sin(radians(b.place.lat - a.place.lat) / 2) ** 2
        + cos(radians(a.place.lat)) * cos(radians(b.place.lat))
            * sin(radians(b.place.lon - a.place.lon) / 2) ** 2
    ))) AS distance_km,
    round(1000 * distance_km) AS metres
FROM places a, places b
