SELECT idepisode, title, episode_key, episode
FROM library WHERE series_key = '70001' AND season_key = '1'
