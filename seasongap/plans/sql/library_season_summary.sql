SELECT title, season_key, local_count, series_key
FROM local
ORDER BY title NULLS FIRST, season_key NULLS FIRST
