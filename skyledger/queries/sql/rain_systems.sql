-- uses: readings
WITH RECURSIVE patches AS (
    SELECT *, row_number() OVER (ORDER BY tz_id, wet_hour, cell_y, cell_x) AS patch
    FROM (
        SELECT tz_id, date_trunc('hour', time_recorded) AS wet_hour,
            floor(4 * lat)::BIGINT AS cell_y,
            (floor(4 * lon)::BIGINT + 1440) % 1440 AS cell_x, max(precip_mm) AS peak
        FROM readings
        WHERE precip_mm > 0 AND abs(lat) <= 90 AND abs(lon) <= 180
        GROUP BY ALL
    )
), touching AS (
    SELECT a.patch, b.patch AS other
    FROM (SELECT *, wet_hour + unnest([-1, 0, 1]) * INTERVAL 1 HOUR AS near_hour FROM patches) a
    JOIN patches b ON b.tz_id = a.tz_id AND b.wet_hour = a.near_hour
    WHERE abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) IN (0, 1, 1439)
), reached AS (
    SELECT patch, patch AS seed FROM touching GROUP BY patch HAVING min(other) = patch
    UNION
    SELECT other, seed FROM reached JOIN touching USING (patch) WHERE other > seed
)
SELECT tz_id, min(wet_hour) AS first_hour, arg_min(cell_y, patch) AS cell_y,
    arg_min(cell_x, patch) AS cell_x, max(wet_hour) AS last_hour, count(*) AS patches,
    count(DISTINCT (cell_y, cell_x)) AS cells, max(peak) AS peak_precip_mm
FROM patches JOIN (SELECT patch, min(seed) AS seed FROM reached GROUP BY patch) USING (patch)
GROUP BY tz_id, seed
