SELECT count(*) AS library_seasons, count(*) FILTER (season <> 0) AS checked_seasons FROM local
