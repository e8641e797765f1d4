-- uses: place_pairs
SELECT place.*, row_number() OVER (PARTITION BY place ORDER BY metres, other) AS near_rank,
    other.name AS near_name, other.lat AS near_lat, other.lon AS near_lon,
    other.tz_id AS near_tz_id, distance_km
FROM place_pairs
WHERE metres <= 50000 AND other <> place
QUALIFY near_rank <= 5
