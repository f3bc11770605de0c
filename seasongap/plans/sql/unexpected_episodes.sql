WITH copies AS (SELECT series_id, season, episode, count(DISTINCT idepisode) AS copies FROM held GROUP BY ALL),
known_seasons AS (SELECT DISTINCT series_id, season, true AS has_season FROM english),
known_episodes AS (
  SELECT series_id, season, episode, count(*) AS listings, min(first_aired) AS earliest
  FROM english GROUP BY ALL
)
SELECT series_id, season, episode,
       CASE WHEN has_season IS NULL THEN 'unknown_season'
            WHEN listings IS NULL THEN 'unknown_episode'
            WHEN earliest IS NULL THEN 'undated'
            ELSE 'not_yet_aired' END AS reason,
       copies
FROM copies
LEFT JOIN known_seasons USING (series_id, season)
LEFT JOIN known_episodes USING (series_id, season, episode)
WHERE series_id IN (SELECT series_id FROM english) AND (earliest < DATE '2020-06-01') IS NOT TRUE
