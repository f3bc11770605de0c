SELECT series_id, season, episode, first_aired FROM english
