SELECT series_id, season,
       count(*) FILTER (first_aired < DATE '2020-06-01') AS aired_count,
       count(*) FILTER (first_aired >= DATE '2020-06-01') AS pending_count,
       count(*) FILTER (first_aired IS NULL) AS undated_count
FROM english WHERE season IS NOT NULL GROUP BY ALL
