-- uses: snapshots
SELECT location_name, lat, lon, tz_id, last_updated::DATE AS dt, count(*) AS snapshots,
    count(*) FILTER (pm2_5 >= 0) AS pm2_5_values,
    avg(co) FILTER (co >= 0) AS mean_co,
    avg(no2) FILTER (no2 >= 0) AS mean_no2,
    avg(o3) FILTER (o3 >= 0) AS mean_o3,
    avg(so2) FILTER (so2 >= 0) AS mean_so2,
    avg(pm2_5) FILTER (pm2_5 >= 0) AS mean_pm2_5,
    avg(pm10) FILTER (pm10 >= 0) AS mean_pm10,
    max(us_epa_index) AS worst_us_epa_index, max(gb_defra_index) AS worst_gb_defra_index
FROM snapshots
WHERE last_updated IS NOT NULL
GROUP BY ALL
