WITH others AS (
  SELECT series_id, season, lang, count(*) FILTER (first_aired < DATE '2020-06-01') AS aired_count
  FROM catalog_episodes ANTI JOIN english USING (series_id, season)
  GROUP BY ALL
)
SELECT title, season_key, series_id, lang, local_count, aired_count,
       local_count < aired_count AS is_incomplete
FROM local JOIN others USING (series_id, season)
WHERE season <> 0
QUALIFY row_number() OVER (PARTITION BY title, season_key ORDER BY aired_count DESC, lang) = 1
