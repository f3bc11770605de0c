SELECT idepisode, idseason, c12 AS season_key, c13 AS episode_key FROM episodeview
