-- uses: raw_rows=pooled_rows, timed_rows
SELECT * EXCLUDE (is_new, time_recorded), time_recorded::DATE AS local_date FROM timed_rows
