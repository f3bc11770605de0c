SELECT title, season_key, local_count, series_key FROM local
