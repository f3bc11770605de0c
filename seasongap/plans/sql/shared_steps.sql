-- Named steps that the statements of the single jobs build on.
WITH RECURSIVE
shows AS (
  SELECT idshow, c00 AS title, c12 AS series_key,
         TRY_CAST(regexp_extract(c12, '^[ \t\r\n]*([+-]?[0-9]+)[ \t\r\n]*$', 1) AS BIGINT) AS series_id
  FROM tvshow
),
-- Every season and episode key that occurs, with its integer value if it has one.
key_values AS (
  SELECT text,
         TRY_CAST(regexp_extract(text, '^[ \t\r\n]*([+-]?[0-9]+)[ \t\r\n]*$', 1) AS INT) AS number
  FROM (SELECT unnest([c12, c13]) AS text FROM episodeview
        UNION SELECT unnest([c12, c13]) FROM library_changes)
),
entries AS (
  SELECT e.* RENAME (c12 AS season_key, c13 AS episode_key), s.number AS season, n.number AS episode
  FROM episodeview e
  LEFT JOIN key_values s ON s.text = e.c12
  LEFT JOIN key_values n ON n.text = e.c13
),
show_seasons AS (SELECT idseason, shows.* FROM seasons JOIN shows USING (idshow)),
library AS (SELECT * FROM entries JOIN show_seasons USING (idseason)),
english AS (SELECT * FROM catalog_episodes WHERE lang = 'en'),

-- The nested snapshot, flattened. A season without episodes keeps one row.
tree AS (
  SELECT series_id, lang, listing.season AS season, item.episode AS episode,
         CASE WHEN regexp_full_match(item.first_aired, '\d{4}-\d\d-\d\d') AND item.first_aired > '0001'
              THEN TRY_CAST(item.first_aired AS DATE) END AS first_aired,
         coalesce(len(listing.episodes) > 0, false) AS is_episode
  FROM (SELECT *, unnest(CASE WHEN len(listing.episodes) > 0 THEN listing.episodes ELSE [NULL] END) AS item
        FROM (SELECT series_id, lang, unnest(seasons) AS listing FROM catalog_series))
),

-- Both tables after their change feeds.
library_deciding AS (
  SELECT * FROM library_changes
  QUALIFY row_number() OVER (PARTITION BY idepisode ORDER BY changed_at DESC, change_id DESC) = 1
),
changed_entries AS (
  SELECT idepisode, idseason, c12 AS season_key, c13 AS episode_key, NULL::BIGINT AS last_change_id
  FROM episodeview ANTI JOIN library_deciding USING (idepisode)
  UNION ALL
  SELECT idepisode, idseason, c12, c13, change_id FROM library_deciding WHERE change_kind <> 'remove'
),
changed_library AS (
  SELECT show_seasons.*, season_key, s.number AS season, n.number AS episode
  FROM changed_entries JOIN show_seasons USING (idseason)
  LEFT JOIN key_values s ON s.text = season_key
  LEFT JOIN key_values n ON n.text = episode_key
),
catalog_deciding AS (
  SELECT * FROM catalog_changes
  QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY changed_at DESC, change_id DESC) = 1
),
changed_catalog AS (
  SELECT entry_id, series_id, lang, season, episode, first_aired, NULL::BIGINT AS last_change_id
  FROM catalog_episodes ANTI JOIN catalog_deciding USING (entry_id)
  UNION ALL
  SELECT entry_id, series_id, lang, season, episode, first_aired, change_id
  FROM catalog_deciding WHERE change_kind <> 'remove'
),
-- Library changes with the episode that they name.
named_changes AS (
  SELECT change_id, change_kind, changed_at, series_id, s.number AS season, n.number AS episode
  FROM library_changes JOIN show_seasons USING (idseason)
  JOIN key_values s ON s.text = c12
  JOIN key_values n ON n.text = c13
),

-- The audit, for three runs: on the snapshots, on the nested catalog, and after the feeds.
run_library AS (
  SELECT run, title, series_key, series_id, season_key, season, episode
  FROM library, (VALUES ('snapshot'), ('nested')) runs(run)
  UNION ALL
  SELECT 'changed', title, series_key, series_id, season_key, season, episode FROM changed_library
),
run_aired AS (
  SELECT run, series_id, season, count(*) FILTER (first_aired < as_of) AS aired_count
  FROM (SELECT 'snapshot' AS run, DATE '2020-06-01' AS as_of, series_id, season, first_aired FROM english
        UNION ALL
        SELECT 'nested', DATE '2020-06-01', series_id, season, first_aired FROM tree WHERE lang = 'en'
        UNION ALL
        SELECT 'changed', DATE '2020-09-01', series_id, season, first_aired
        FROM changed_catalog WHERE lang = 'en')
  GROUP BY ALL
),
run_local AS (
  SELECT run, title, season_key, season, count(*) AS local_count, min(series_key) AS series_key,
         arg_min_null(series_id, series_key) AS series_id
  FROM run_library GROUP BY ALL
),
run_found AS (
  SELECT run, series_key, season_key, bool_or(episode IS NULL) AS unreadable,
         coalesce(list(episode ORDER BY episode) FILTER (episode IS NOT NULL), []) AS found
  FROM run_library GROUP BY ALL
),
run_verdicts AS (
  SELECT *,
         [n::INT FOR n IN generate_series(1, aired_count) IF NOT list_contains(found, n)] AS missing,
         CASE WHEN season IS NULL THEN 'bad_season'
              WHEN series_id IS NULL THEN 'bad_series_id'
              WHEN aired_count IS NULL THEN 'not_in_catalog'
              WHEN local_count < aired_count AND unreadable THEN 'bad_episode' END AS reason
  FROM run_local
  LEFT JOIN run_aired USING (run, series_id, season)
  LEFT JOIN run_found USING (run, series_key, season_key)
  WHERE season IS DISTINCT FROM 0
),
run_reported AS (SELECT * FROM run_verdicts WHERE local_count < aired_count AND reason IS NULL),
local AS (SELECT * FROM run_local WHERE run = 'snapshot'),
verdicts AS (SELECT * FROM run_verdicts WHERE run = 'snapshot'),
coverage AS (SELECT * FROM verdicts WHERE aired_count IS NOT NULL),
reported AS (SELECT * FROM run_reported WHERE run = 'snapshot'),

-- Episodes matched one by one.
held AS (
  SELECT * FROM library WHERE series_id IS NOT NULL AND season IS NOT NULL AND episode IS NOT NULL
),
listed AS (
  SELECT *, EXISTS (SELECT 1 FROM held h WHERE h.series_id = c.series_id AND h.season = c.season
                                           AND h.episode = c.episode) AS owned
  FROM (SELECT series_id, season, episode, min(first_aired) AS first_aired
        FROM english WHERE season <> 0 AND episode IS NOT NULL GROUP BY ALL) c
),
aired AS (SELECT * FROM listed WHERE first_aired < DATE '2020-06-01'),
collected AS (SELECT * FROM aired SEMI JOIN held USING (series_id)),

-- Redirects, walked backwards from the ids that have none. Cycles are never reached.
redirects AS (
  SELECT old_series_id, new_series_id FROM series_redirects WHERE new_series_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY old_series_id
                             ORDER BY merged_at DESC NULLS LAST, new_series_id DESC) = 1
),
resolved AS (
  SELECT old_series_id, new_series_id AS final_series_id, 1 AS hops
  FROM redirects WHERE new_series_id NOT IN (SELECT old_series_id FROM redirects)
  UNION ALL
  SELECT r.old_series_id, final_series_id, hops + 1
  FROM redirects r JOIN resolved ON resolved.old_series_id = r.new_series_id
)
