SELECT title, season_key, local_count, aired_count, missing FROM run_reported WHERE run = 'nested'
