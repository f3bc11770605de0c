SELECT title, series_id, season_key, local_count, aired_count,
       local_count < aired_count AS is_incomplete
FROM coverage
