WITH profiles AS (
    SELECT {
        row_count: count(*),
        null_count: count(*) - count(COLUMNS(*)),
        distinct_count: count(DISTINCT COLUMNS(*)),
        is_text: any_value(typeof(COLUMNS(*))) = 'VARCHAR',
        low: try_cast(min(COLUMNS(*)) AS DOUBLE),
        high: try_cast(max(COLUMNS(*)) AS DOUBLE),
        longest: max(length(COLUMNS(*)::VARCHAR))
    }
    FROM weather_daily
)
SELECT column_name, p.row_count, p.null_count, p.distinct_count,
    if(p.is_text, NULL, p.low) AS min_value,
    if(p.is_text, NULL, p.high) AS max_value,
    if(p.is_text, p.longest, NULL) AS max_length
FROM (UNPIVOT profiles ON COLUMNS(*) INTO NAME column_name VALUE p)
