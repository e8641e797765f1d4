-- The raw rows with their time as a wall clock, null unless valid.
-- uses: raw_rows
SELECT *,
    CASE WHEN regexp_full_match(time, '\d{4}-\d\d?-\d\d? \d\d?:\d\d?')
        AND time NOT LIKE '0000%' THEN try_strptime(time, '%Y-%m-%d %H:%M') END AS time_recorded
FROM raw_rows
