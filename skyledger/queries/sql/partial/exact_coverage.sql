-- The exact numbers that approx_coverage_counts estimates.
-- uses: placed_rows
SELECT ['day', 'month', 'total'][1 + grouping(first_day) + grouping(dt)] AS grain,
    coalesce(dt, first_day) AS period_start, count(*) AS raw_rows,
    count(DISTINCT (name, lat, lon, tz_id)) AS places,
    count(DISTINCT (name, lat, lon, tz_id, time_recorded)) AS place_hours
FROM (
    SELECT *, time_recorded::DATE AS dt, date_trunc('month', dt)::DATE AS first_day FROM placed_rows
)
GROUP BY ROLLUP (first_day, dt)
