SELECT series_id, season, episode, first_aired, episode_name,
       EXISTS (SELECT 1 FROM held h WHERE h.series_id = c.series_id AND h.season = c.season) AS season_held
FROM collected c JOIN english USING (series_id, season, episode, first_aired)
WHERE NOT owned
QUALIFY row_number() OVER (PARTITION BY series_id, season, episode ORDER BY entry_id) = 1
