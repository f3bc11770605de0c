SELECT title, series_id, season_key, local_count, aired_count
FROM coverage WHERE local_count < aired_count
