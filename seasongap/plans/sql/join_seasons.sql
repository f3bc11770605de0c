SELECT idseason, season_key, idshow, count(*) AS local_count
FROM entries JOIN seasons USING (idseason) GROUP BY ALL
