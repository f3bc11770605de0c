SELECT series_id, season, count(*) AS listed_count,
       count(*) FILTER (first_aired < DATE '2020-09-01') AS aired_count
FROM changed_catalog WHERE lang = 'en' AND season IS NOT NULL GROUP BY ALL
