WITH sequence AS (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY season, episode) AS place FROM aired
),
bookmarks AS (
  SELECT series_id, max(place) AS bookmark
  FROM sequence JOIN held USING (series_id, season, episode) WHERE playcount > 0 GROUP BY ALL
),
gaps AS (
  SELECT * FROM sequence JOIN bookmarks USING (series_id) WHERE place > bookmark AND NOT owned
  QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY place) = 1
)
SELECT series_id, g.season, g.episode,
       count(*) FILTER (s.owned AND s.place > bookmark AND s.place < g.place) AS playable_before,
       count(*) FILTER (s.owned AND s.place > g.place) AS stranded_after
FROM gaps g JOIN sequence s USING (series_id)
GROUP BY ALL
