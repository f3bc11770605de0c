SELECT series_id, season, list_sort(list(DISTINCT episode)) AS missing
FROM english
SEMI JOIN (SELECT * FROM changed_library WHERE episode IS NOT NULL) USING (series_id, season)
ANTI JOIN changed_library USING (series_id, season, episode)
WHERE season <> 0 AND episode IS NOT NULL AND first_aired < DATE '2020-09-01'
GROUP BY ALL
