WITH suggestions AS (
  SELECT strpath, idseason AS suggested_idseason FROM library WHERE strpath <> ''
  GROUP BY strpath, idseason
  QUALIFY row_number() OVER (PARTITION BY strpath ORDER BY count(DISTINCT idepisode) DESC, idseason) = 1
)
SELECT DISTINCT idepisode,
       CASE WHEN e.idseason IS NULL THEN 'no_season_id'
            WHEN s.idseason IS NULL THEN 'unknown_season'
            WHEN s.idshow IS NULL THEN 'no_show_id'
            ELSE 'unknown_show' END AS reason,
       suggested_idseason
FROM episodeview e
LEFT JOIN seasons s ON s.idseason = e.idseason
LEFT JOIN suggestions USING (strpath)
WHERE idepisode NOT IN (SELECT idepisode FROM library)
