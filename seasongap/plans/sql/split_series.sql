WITH main AS (
  SELECT series_id, idshow AS main_idshow, count(DISTINCT (season, episode)) AS episodes
  FROM held GROUP BY series_id, idshow
  QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY episodes DESC, idshow) = 1
)
SELECT series_id, count(DISTINCT idshow) AS show_count, count(DISTINCT [title]) AS title_count,
       count(DISTINCT (season, episode)) AS pooled_episodes, main_idshow,
       pooled_episodes - episodes AS gained_episodes
FROM held JOIN main USING (series_id)
WHERE series_id > 0
GROUP BY series_id, main_idshow, episodes HAVING show_count > 1
