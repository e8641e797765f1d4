-- uses: districts
SELECT district_id, name AS district, lat, lon, tz_id, country_id FROM districts
