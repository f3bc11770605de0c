WITH leads AS (
  SELECT 1 AS rank, 'inside_file' AS kind, series_id, season, episode, idepisode
  FROM {gaps_in_multi_episode_files}
  UNION ALL
  SELECT 2, 'file_name', series_id, tagged.season, tagged.episode, idepisode
  FROM {filename_number_recovery} tagged JOIN library USING (idepisode)
  UNION ALL
  SELECT 3, 'name_and_date', series_id, c.season, c.episode, idepisode
  FROM library JOIN english c USING (series_id)
  WHERE lower(trim(c00, ' ')) = nullif(lower(trim(episode_name, ' ')), '')
    AND c05 = first_aired::VARCHAR
  UNION ALL
  SELECT 4, 'air_date', series_id, season, episode, idepisode FROM {air_date_number_recovery}
  UNION ALL
  SELECT 5, 'orphan', series_id, season, episode, idepisode
  FROM {orphan_episodes}
  JOIN entries USING (idepisode)
  JOIN show_seasons ON show_seasons.idseason = suggested_idseason
)
SELECT series_id, season, episode, coalesce(kind, 'absent') AS explanation, idepisode
FROM collected LEFT JOIN leads USING (series_id, season, episode)
WHERE NOT owned
QUALIFY row_number() OVER (PARTITION BY series_id, season, episode ORDER BY rank, idepisode) = 1
