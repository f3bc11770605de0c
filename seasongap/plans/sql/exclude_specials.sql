SELECT title, season_key, season, local_count FROM verdicts
