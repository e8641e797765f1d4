-- The values that pm25_estimate learns from.
-- uses: snapshots
SELECT pm2_5 FROM snapshots WHERE pm2_5 >= 0 AND last_updated_epoch < 1712707200
