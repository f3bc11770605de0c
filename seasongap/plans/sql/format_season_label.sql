SELECT title, season_key || ' (' || local_count || '/' || aired_count || ')' AS season_label
FROM coverage
