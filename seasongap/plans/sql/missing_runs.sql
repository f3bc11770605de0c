WITH bounds AS (
  SELECT series_id, season, min(episode) AS low, max(episode) AS high FROM aired WHERE owned GROUP BY ALL
),
lacking AS (
  SELECT *, episode - row_number() OVER (PARTITION BY series_id, season ORDER BY episode) AS island
  FROM aired WHERE NOT owned
)
SELECT series_id, season, min(episode) AS first_episode, max(episode) AS last_episode,
       CASE WHEN max(episode) < low THEN 'leading'
            WHEN min(episode) > high THEN 'trailing'
            ELSE 'inner' END AS place
FROM lacking JOIN bounds USING (series_id, season)
GROUP BY series_id, season, island, low, high
