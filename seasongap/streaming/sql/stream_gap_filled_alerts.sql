SELECT series_id, season, episode, change_id, (changed_at::DATE - first_aired)::INT AS days_outstanding
FROM aired JOIN named_changes USING (series_id, season, episode)
WHERE NOT owned AND change_kind <> 'remove'
QUALIFY row_number() OVER (PARTITION BY series_id, season, episode ORDER BY changed_at, change_id) = 1
