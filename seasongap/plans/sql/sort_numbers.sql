SELECT title, season_key, missing FROM reported
