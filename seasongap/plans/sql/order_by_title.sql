SELECT title, season_key, season, local_count
FROM verdicts
ORDER BY title NULLS FIRST, season NULLS FIRST, season_key NULLS FIRST
