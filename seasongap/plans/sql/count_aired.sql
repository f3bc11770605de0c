SELECT series_id, season, aired_count FROM run_aired WHERE run = 'snapshot' AND season IS NOT NULL
