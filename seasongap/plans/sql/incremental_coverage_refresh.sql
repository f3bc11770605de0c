SELECT title, series_id, season_key, local_count, aired_count
FROM run_verdicts WHERE run = 'changed' AND aired_count IS NOT NULL
