SELECT series_key, season_key, count(*) AS held_rows, count(*) - count(episode) AS unreadable_rows,
       list_sort(list_distinct(list(episode))) AS numbers,
       trim(numbers::VARCHAR, '[]') AS numbers_text
FROM library
WHERE series_key IS NOT NULL AND season_key IS NOT NULL
GROUP BY series_key, season_key
