WITH RECURSIVE links AS (
  SELECT a.idshow AS one, b.idshow AS other FROM shows a JOIN shows b USING (title) WHERE title <> ''
  UNION
  SELECT a.idshow, b.idshow FROM shows a JOIN shows b USING (series_id) WHERE series_id > 0
),
reach AS (
  SELECT idshow, idshow AS reached FROM shows
  UNION
  SELECT idshow, other FROM reach JOIN links ON one = reached
)
SELECT r.idshow, min(reached) AS cluster_id, count(*) AS show_count,
       count(DISTINCT series_id) FILTER (series_id > 0) AS series_count
FROM reach r JOIN shows s ON s.idshow = reached
GROUP BY r.idshow
