WITH counts AS (
  SELECT series_id, season, lang, count(*) FILTER (first_aired < DATE '2020-06-01') AS aired_count
  FROM catalog_episodes WHERE season <> 0 GROUP BY ALL
)
SELECT series_id, season, o.lang, e.aired_count AS english_count, o.aired_count AS other_count
FROM counts e JOIN counts o USING (series_id, season)
WHERE e.lang = 'en' AND e.aired_count <> o.aired_count
