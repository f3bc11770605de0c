SELECT title, season_key, trim(missing::VARCHAR, '[]') AS missing FROM reported
