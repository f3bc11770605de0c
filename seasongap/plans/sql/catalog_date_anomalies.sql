SELECT series_id, season, episode, first_aired,
       lag(episode) OVER numbered AS previous_episode,
       lag(first_aired) OVER numbered AS previous_aired,
       (previous_aired - first_aired)::INT AS days_back
FROM listed WHERE first_aired IS NOT NULL
WINDOW numbered AS (PARTITION BY series_id, season ORDER BY episode)
QUALIFY days_back > 0
