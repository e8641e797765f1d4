-- uses: readings
SELECT name, lat, lon, tz_id, time_recorded, temp_c, avg(temp_c) OVER same_hour AS normal_c,
    stddev_samp(temp_c) OVER same_hour AS spread_c, (temp_c - normal_c) / spread_c AS z_score
FROM readings
WHERE temp_c BETWEEN -90 AND 60
WINDOW same_hour AS (PARTITION BY name, lat, lon, tz_id, hour(time_recorded))
QUALIFY count(*) OVER same_hour >= 12 AND count(DISTINCT temp_c) OVER same_hour > 1
    AND round(abs(z_score), 6) > 3
