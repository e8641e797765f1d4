-- uses: readings
SELECT country, least(chance_of_rain // 10 * 10, 90) AS chance_band, count(*) AS readings,
    count(*) FILTER (precip_mm > 0) AS wet_readings, avg(chance_of_rain / 100) AS mean_chance,
    avg((chance_of_rain / 100 - if(precip_mm > 0, 1, 0)) ** 2) AS brier_score
FROM readings
WHERE chance_of_rain BETWEEN 0 AND 100 AND precip_mm >= 0
GROUP BY ALL
