-- The rows of pm25_estimate, without the estimate.
-- uses: snapshots
SELECT id, if(pm2_5 >= 0, pm2_5, NULL) AS pm2_5
FROM snapshots
WHERE greatest(co, no2, o3, so2) >= 0
    AND (pm2_5 >= 0 AND last_updated_epoch < 1712707200) IS NOT TRUE
