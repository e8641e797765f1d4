-- uses: parsed_polls
SELECT country, make_timestamp((last_updated_epoch // 3600 - back) * 3600000000) AS window_start,
    count(*) AS polls, avg(pm2_5) AS mean_pm2_5, max(pm2_5) AS max_pm2_5
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM parsed_polls)
WHERE verdict = 'ok' AND country IS NOT NULL AND pm2_5 >= 0
    AND last_updated_epoch >= 0 AND last_updated_epoch < epoch(TIMESTAMP '3000-01-01')
GROUP BY ALL
