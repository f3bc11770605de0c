SELECT idepisode, idshow, title, series_id, season, episode, count(*) AS row_count,
       CASE WHEN season IS NULL THEN 'bad_season'
            WHEN series_id IS NULL THEN 'bad_series_id'
            WHEN episode IS NULL THEN 'bad_episode' END AS fault
FROM library GROUP BY ALL
