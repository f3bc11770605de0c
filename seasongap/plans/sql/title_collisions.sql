SELECT title, count(*) AS show_count, list_sort(list(DISTINCT series_id)) AS series_ids
FROM shows WHERE series_id > 0
GROUP BY title HAVING count(DISTINCT series_id) > 1
