-- The latest answer for each place and time.
-- uses: placed_rows
SELECT *, count(*) OVER same_hour AS copies
FROM placed_rows
WINDOW same_hour AS (PARTITION BY name, lat, lon, tz_id, time_recorded)
QUALIFY 1 = row_number() OVER (same_hour ORDER BY
    localtime_epoch DESC, region DESC, country DESC, "localtime" DESC, time DESC, temp_c DESC,
    temp_f DESC, condition_text DESC, condition_icon DESC, wind_mph DESC, wind_kph DESC,
    wind_degree DESC, wind_dir DESC, pressure_mb DESC, pressure_in DESC, precip_mm DESC,
    precip_in DESC, snow_cm DESC, humidity DESC, cloud DESC, feelslike_c DESC, feelslike_f DESC,
    windchill_c DESC, windchill_f DESC, heatindex_c DESC, heatindex_f DESC, dewpoint_c DESC,
    dewpoint_f DESC, will_it_rain DESC, chance_of_rain DESC, will_it_snow DESC,
    chance_of_snow DESC, vis_km DESC, vis_miles DESC, gust_mph DESC, gust_kph DESC, uv DESC)
