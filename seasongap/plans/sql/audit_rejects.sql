SELECT title, series_key, season_key, reason FROM verdicts WHERE reason IS NOT NULL
