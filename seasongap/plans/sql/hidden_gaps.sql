SELECT title, season_key, local_count, aired_count, missing
FROM coverage WHERE local_count >= aired_count AND len(missing) > 0
