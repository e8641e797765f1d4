-- Each raw row once per district of its place, under that district's country.
-- uses: timed_rows, districts
SELECT timed_rows.* EXCLUDE (country), districts.country, district_id
FROM timed_rows JOIN districts USING (name, lat, lon, tz_id)
