-- uses: history_verdicts
WITH resolved AS (
    SELECT location_id, q, location ->> '$.name' AS name, (location ->> '$.lat')::DOUBLE AS lat,
        (location ->> '$.lon')::DOUBLE AS lon, location ->> '$.tz_id' AS tz_id
    FROM (FROM history_verdicts WHERE verdict = 'ok') JOIN watch_list USING (location_id)
    WHERE active AND name IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND tz_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY location_id ORDER BY fetched_at DESC, response_id DESC)
)
SELECT *, min(location_id) OVER place AS covered_by, count(*) OVER place AS searches
FROM resolved
WINDOW place AS (PARTITION BY name, lat, lon, tz_id)
QUALIFY location_id <> covered_by
