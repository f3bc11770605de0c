WITH additions AS (
  SELECT *, lag(changed_at) OVER (PARTITION BY idshow ORDER BY changed_at) AS previous
  FROM (SELECT DISTINCT * FROM library_changes) JOIN seasons USING (idseason)
  WHERE change_kind = 'add' AND idshow IS NOT NULL
)
SELECT idshow, min(changed_at) AS started_at, max(changed_at) AS ended_at,
       count(*) AS added_count, count(DISTINCT idseason) AS season_count
FROM (SELECT *, count(*) FILTER (changed_at > previous + INTERVAL 30 MINUTE)
                  OVER (PARTITION BY idshow ORDER BY changed_at) AS session_no
      FROM additions)
GROUP BY idshow, session_no
