-- uses: readings, place_pairs
WITH kept AS (
    SELECT struct_pack(name, lat, lon, tz_id) AS place, time_recorded, temp_c
    FROM readings
    WHERE temp_c BETWEEN -90 AND 60
), nearest AS (
    SELECT place, other
    FROM place_pairs
    WHERE metres <= 50000 AND other <> place AND other.tz_id = place.tz_id
        AND other IN (SELECT place FROM kept)
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY metres, other) <= 5
)
SELECT own.place.name, own.place.lat, own.place.lon, own.place.tz_id, own.time_recorded,
    own.temp_c, count(*) AS neighbours, median(nearby.temp_c) AS median_c
FROM kept own
JOIN nearest USING (place)
JOIN kept nearby ON nearby.place = nearest.other AND nearby.time_recorded = own.time_recorded
GROUP BY ALL
HAVING neighbours >= 2 AND round(abs(any_value(own.temp_c) - median_c), 2) > 8
