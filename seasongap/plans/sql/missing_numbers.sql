SELECT title, season_key, unnest(missing) AS episode FROM reported
