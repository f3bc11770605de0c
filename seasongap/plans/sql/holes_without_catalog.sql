SELECT idshow, season, previous + 1 AS first_episode, episode - 1 AS last_episode,
       episode::BIGINT - previous - 1 AS absent_count
FROM (SELECT idshow, season, episode,
             lag(episode, 1, 0) OVER (PARTITION BY idshow, season ORDER BY episode) AS previous
      FROM library WHERE season <> 0 AND episode > 0)
WHERE episode - previous > 1
