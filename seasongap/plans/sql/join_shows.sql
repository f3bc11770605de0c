SELECT idepisode, idseason, season_key, episode_key, title, series_key FROM library
