SELECT series_id, season, episode, first_aired, is_episode FROM tree WHERE lang = 'en'
