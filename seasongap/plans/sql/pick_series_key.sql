SELECT title, season_key, min(series_key) AS series_key, count(DISTINCT library.series_key) AS key_count
FROM library GROUP BY ALL
