WITH series AS (
  SELECT series_id, count(*) AS episodes, count(*) FILTER (NOT owned) AS lacking
  FROM collected GROUP BY ALL
),
labelled AS (
  SELECT series.*, network, unnest(CASE WHEN len(genres) > 0 THEN genres ELSE [NULL] END) AS genre
  FROM series LEFT JOIN catalog_series c ON c.series_id = series.series_id AND lang = 'en'
),
cells AS (
  SELECT 'network_genre' AS breakdown, network, genre, series_id, episodes, lacking FROM labelled
  UNION SELECT 'network', network, NULL, series_id, episodes, lacking FROM labelled
  UNION SELECT 'genre', NULL, genre, series_id, episodes, lacking FROM labelled
  UNION SELECT 'total', NULL, NULL, series_id, episodes, lacking FROM labelled
)
SELECT breakdown, network, genre, count(*) AS series_count,
       sum(episodes)::BIGINT AS aired_episodes, sum(lacking)::BIGINT AS missing_episodes
FROM cells GROUP BY ALL
