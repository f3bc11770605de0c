SELECT idseason, s.season, season_key,
       CASE WHEN e.season IS NULL THEN 'unreadable'
            WHEN e.season <> s.season THEN 'other_season'
            ELSE 'spelling' END AS fault,
       count(DISTINCT idepisode) AS episode_count
FROM entries e JOIN seasons s USING (idseason)
WHERE s.season IS NOT NULL AND season_key IS DISTINCT FROM s.season::VARCHAR
GROUP BY ALL
