-- uses: timed_rows
SELECT name, time, time_recorded, "localtime",
    CASE WHEN regexp_full_match("localtime", '\d{4}-\d\d?-\d\d? \d\d?:\d\d?')
        AND "localtime" NOT LIKE '0000%' THEN try_strptime("localtime", '%Y-%m-%d %H:%M') END
        AS answered_at
FROM timed_rows
