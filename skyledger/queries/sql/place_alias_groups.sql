-- uses: place_pairs
WITH RECURSIVE links AS (
    SELECT place, other, row_count
    FROM place_pairs
    WHERE metres <= 2000
        AND lower(trim(nfc_normalize(place.name), ' '))
            = lower(trim(nfc_normalize(other.name), ' '))
), chains AS (
    SELECT * FROM links
    UNION
    SELECT chains.place, links.other, chains.row_count
    FROM chains JOIN links ON links.place = chains.other
), members AS (
    SELECT other, count(*) AS group_size, max(row_count) FILTER (place = other) AS raw_rows,
        first(place ORDER BY row_count DESC, place) AS leader
    FROM chains
    GROUP BY other
)
SELECT other.*, raw_rows, group_size, leader.name AS main_name, leader.lat AS main_lat,
    leader.lon AS main_lon, leader.tz_id AS main_tz_id
FROM members
