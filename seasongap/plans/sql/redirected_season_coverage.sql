SELECT title, season_key, series_key, final_series_id AS series_id, local_count,
       count(*) FILTER (first_aired < DATE '2020-06-01') AS aired_count
FROM local l
JOIN resolved ON old_series_id = l.series_id
JOIN english c ON c.series_id = final_series_id AND c.season = l.season
WHERE l.season <> 0
GROUP BY ALL
