WITH earlier AS (
  SELECT series_id, lang, season, episode, min(first_aired) AS old_date, count(*) AS old_rows
  FROM tree WHERE season IS NOT NULL AND episode IS NOT NULL GROUP BY ALL
),
later AS (
  SELECT series_id, lang, season, episode, min(first_aired) AS new_date, count(*) AS new_rows
  FROM catalog_episodes WHERE season IS NOT NULL AND episode IS NOT NULL GROUP BY ALL
)
SELECT series_id, lang, season, episode,
       CASE WHEN old_rows IS NULL THEN 'added'
            WHEN new_rows IS NULL THEN 'removed'
            ELSE 'redated' END AS difference,
       old_date, new_date,
       coalesce(old_date < DATE '2020-06-01', false)
         <> coalesce(new_date < DATE '2020-06-01', false) AS flips_aired
FROM earlier FULL JOIN later USING (series_id, lang, season, episode)
WHERE old_rows IS NULL OR new_rows IS NULL OR old_date IS DISTINCT FROM new_date
