-- uses: raw_rows=pooled_rows, readings
SELECT * EXCLUDE (is_new, copies) FROM readings
