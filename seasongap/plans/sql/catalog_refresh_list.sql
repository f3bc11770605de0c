WITH series AS (
  SELECT series_id, count(DISTINCT season) AS held_seasons
  FROM library WHERE series_id > 0 AND season <> 0 GROUP BY ALL
),
answers AS (
  SELECT *, max(fetched_at) FILTER (http_status = 200) OVER (PARTITION BY series_id) AS last_success
  FROM catalog_responses WHERE lang = 'en'
)
SELECT series_id, held_seasons, last_success,
       count(DISTINCT fetch_id) FILTER (last_success IS NULL OR fetched_at > last_success) AS failed_since
FROM series LEFT JOIN answers USING (series_id)
WHERE last_success IS NULL OR last_success < DATE '2020-08-25'
GROUP BY ALL
