-- uses: fetched_hours
WITH hour_keys AS (
    SELECT DISTINCT origin.response_id, origin.dt, unnest(json_keys(origin.entry)) AS hour_key
    FROM fetched_hours
), refused AS (
    SELECT response_id
    FROM hour_keys
    WHERE hour_key <> 'region' AND hour_key NOT IN (
        SELECT hour_key FROM hour_keys WHERE dt BETWEEN '2024-04-07' AND '2024-04-13')
)
SELECT * EXCLUDE (origin),
    (origin.entry ->> '$.time_epoch')::BIGINT AS time_epoch,
    (origin.entry ->> '$.is_day')::BIGINT AS is_day,
    (origin.entry ->> '$.condition.code')::BIGINT AS condition_code,
    (origin.entry ->> '$.solar.direct')::DOUBLE AS solar_direct,
    (origin.entry ->> '$.solar.diffuse')::DOUBLE AS solar_diffuse,
    (origin.entry -> '$.flags')::VARCHAR[] AS flags
FROM fetched_hours
WHERE origin.dt BETWEEN '2024-04-07' AND '2024-04-13'
    OR origin.dt = '2024-04-15' AND origin.response_id NOT IN (FROM refused)
