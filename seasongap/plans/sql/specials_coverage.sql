WITH specials AS (
  SELECT DISTINCT series_id, episode, h.idepisode IS NOT NULL AS owned
  FROM english LEFT JOIN held h USING (series_id, season, episode)
  WHERE season = 0 AND episode IS NOT NULL AND first_aired < DATE '2020-06-01'
)
SELECT series_id, count(*) AS aired_specials, count(*) FILTER (owned) AS held_specials,
       coalesce(list(episode ORDER BY episode) FILTER (NOT owned), []) AS missing
FROM specials SEMI JOIN held USING (series_id)
GROUP BY ALL
