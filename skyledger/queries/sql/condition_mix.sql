-- uses: readings
SELECT country, date_trunc('week', time_recorded)::DATE AS week_start,
    lower(trim(condition_text, ' ')) AS sky, count(*) AS readings,
    count(*) / sum(count(*)) OVER (PARTITION BY country, week_start) AS share
FROM readings
WHERE sky <> ''
GROUP BY country, week_start, sky
