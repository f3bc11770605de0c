WITH held_seasons AS (SELECT series_id, season FROM library WHERE season IS NOT NULL)
SELECT series_id, season, count(*) AS aired_count,
       min(first_aired) AS first_aired, max(first_aired) AS last_aired
FROM english
SEMI JOIN held_seasons any_season USING (series_id)
ANTI JOIN held_seasons this_season USING (series_id, season)
WHERE season <> 0 AND english.first_aired < DATE '2020-06-01'
GROUP BY ALL
