-- Each place under each of its countries. Coordinates below 0.0001 would need their exponent
-- written out; the tests of the key functions cover those.
-- uses: raw_rows
SELECT DISTINCT name, lat, lon, tz_id, country, md5(country) AS country_id,
    md5(concat(
        name, '-',
        regexp_replace((lat + 0.0)::VARCHAR, '\.0$', ''), '-',
        regexp_replace((lon + 0.0)::VARCHAR, '\.0$', ''), '-',
        tz_id, '-',
        md5(country)
    )) AS district_id
FROM raw_rows
WHERE country IS NOT NULL
