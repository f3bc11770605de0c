SELECT title, season_key, episode_key, idepisode FROM library ORDER BY ALL NULLS FIRST
