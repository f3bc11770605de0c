WITH series AS (
  SELECT series_id, count(*) FILTER (first_aired < DATE '2020-06-01' AND season <> 0) AS aired_count
  FROM english GROUP BY ALL
)
SELECT idshow, title, series_id,
       (SELECT count(*) FROM seasons s WHERE s.idshow = shows.idshow) AS season_rows, aired_count
FROM shows LEFT JOIN series USING (series_id)
WHERE idshow NOT IN (SELECT idshow FROM library)
