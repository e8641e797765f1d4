-- The rows of wide_fact, without their ids.
-- uses: district_rows
SELECT district_id, time_recorded,
    temp_c, temp_f, condition_text, condition_icon, wind_mph, wind_kph, wind_degree, wind_dir,
    pressure_mb, pressure_in, precip_mm, precip_in, snow_cm, humidity, cloud, feelslike_c,
    feelslike_f, windchill_c, windchill_f, heatindex_c, heatindex_f, dewpoint_c, dewpoint_f,
    will_it_rain, chance_of_rain, will_it_snow, chance_of_snow, vis_km, vis_miles, gust_mph,
    gust_kph, uv
FROM district_rows
