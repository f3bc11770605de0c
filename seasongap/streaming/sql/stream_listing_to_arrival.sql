SELECT l.change_id AS listing_id, l.series_id, l.season, l.episode, a.change_id AS arrival_id,
       (epoch_us(a.changed_at) - epoch_us(l.changed_at)) // 1000000 AS wait_seconds
FROM catalog_changes l
LEFT JOIN named_changes a
  ON a.change_kind = 'add' AND a.series_id = l.series_id AND a.season = l.season
 AND a.episode = l.episode AND a.changed_at BETWEEN l.changed_at AND l.changed_at + INTERVAL 336 HOUR
WHERE l.change_kind = 'add' AND l.lang = 'en' AND l.season IS NOT NULL AND l.episode IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY l.change_id ORDER BY a.changed_at, a.change_id) = 1
