WITH days AS (
  SELECT n, (DATE '2020-06-01' + n * INTERVAL 1 MONTH)::DATE AS audit_date FROM range(4) months(n)
),
entry_changes AS (
  SELECT * FROM days JOIN library_changes ON received_at < audit_date
  QUALIFY row_number() OVER (PARTITION BY n, idepisode ORDER BY changed_at DESC, change_id DESC) = 1
),
listing_changes AS (
  SELECT * FROM days JOIN catalog_changes ON received_at < audit_date
  QUALIFY row_number() OVER (PARTITION BY n, entry_id ORDER BY changed_at DESC, change_id DESC) = 1
),
day_library AS (
  SELECT n, show_seasons.*, c12 AS season_key, s.number AS season, e.number AS episode
  FROM (SELECT n, idseason, c12, c13 FROM (FROM days, episodeview) ANTI JOIN entry_changes USING (n, idepisode)
        UNION ALL
        SELECT n, idseason, c12, c13 FROM entry_changes WHERE change_kind <> 'remove')
  JOIN show_seasons USING (idseason)
  LEFT JOIN key_values s ON s.text = c12
  LEFT JOIN key_values e ON e.text = c13
),
day_aired AS (
  SELECT n, audit_date, series_id, season, count(*) FILTER (first_aired < audit_date) AS aired_count
  FROM (FROM (FROM days, catalog_episodes) ANTI JOIN listing_changes USING (n, entry_id)
        UNION ALL BY NAME
        FROM listing_changes WHERE change_kind <> 'remove')
  WHERE lang = 'en' GROUP BY ALL
),
day_local AS (
  SELECT n, title, season_key, season, count(*) AS local_count, min(series_key) AS series_key,
         arg_min_null(series_id, series_key) AS series_id
  FROM day_library GROUP BY ALL
),
day_found AS (
  SELECT n, series_key, season_key, list(episode) AS found FROM day_library
  GROUP BY ALL HAVING count(episode) = count(*)
),
day_reported AS (
  SELECT *, n - row_number() OVER (PARTITION BY title, season_key ORDER BY n) AS streak
  FROM day_local JOIN day_aired USING (n, series_id, season) JOIN day_found USING (n, series_key, season_key)
  WHERE season <> 0 AND local_count < aired_count
)
SELECT audit_date, title,
       season_key || ' (' || local_count || '/' || aired_count || ')' AS season_label,
       [e FOR e IN generate_series(1, aired_count) IF NOT list_contains(found, e)]::VARCHAR AS missing,
       min(audit_date) OVER (PARTITION BY title, season_key, streak) AS reported_since
FROM day_reported
