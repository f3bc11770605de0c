SELECT title, season_key,
       CASE WHEN earlier IS NULL THEN 'entered' WHEN later IS NULL THEN 'left' ELSE 'changed' END AS movement,
       [n FOR n IN coalesce(later, []) IF NOT list_contains(coalesce(earlier, []), n)] AS newly_missing,
       [n FOR n IN coalesce(earlier, []) IF NOT list_contains(coalesce(later, []), n)] AS no_longer_missing
FROM (SELECT title, season_key,
             first(missing) FILTER (run = 'snapshot') AS earlier,
             first(missing) FILTER (run = 'changed') AS later
      FROM run_reported GROUP BY ALL)
WHERE earlier IS DISTINCT FROM later
