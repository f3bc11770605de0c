SELECT title,
       season_key || ' (' || local_count || '/' || aired_count || ')' AS season_label,
       missing::VARCHAR AS missing
FROM reported
ORDER BY title NULLS FIRST, season, season_key
