SELECT series_id, season, episode, first_aired FROM english WHERE first_aired < DATE '2020-06-01'
