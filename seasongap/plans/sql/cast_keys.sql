SELECT idepisode, series_key, season_key, episode_key, series_id, season, episode FROM library
