SELECT DISTINCT series_key, season_key, found, unreadable FROM coverage WHERE local_count < aired_count
