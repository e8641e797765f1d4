-- uses: history_verdicts
SELECT response_id, location_id, dt, verdict,
    CASE WHEN verdict = 'ok' THEN len(hour_list) END AS hour_count
FROM history_verdicts
