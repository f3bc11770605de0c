SELECT title, season_key, generate_series(1, aired_count)::INT[] AS expected
FROM coverage WHERE local_count < aired_count
