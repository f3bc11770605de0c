SELECT series_id, season, aired_count, unnumbered, repeated,
       [n::INT FOR n IN generate_series(1, aired_count) IF NOT list_contains(numbers, n)] AS phantom,
       [n FOR n IN numbers IF n < 1 OR n > aired_count] AS overlooked
FROM (SELECT series_id, season, count(*) AS aired_count, count(*) - count(episode) AS unnumbered,
             count(episode) - count(DISTINCT episode) AS repeated,
             list_sort(list_distinct(list(episode))) AS numbers
      FROM english WHERE season <> 0 AND first_aired < DATE '2020-06-01' GROUP BY ALL)
WHERE len(phantom) > 0
