WITH faults AS (SELECT * FROM verdicts WHERE reason IS NOT NULL),
first_fault AS (SELECT * FROM faults ORDER BY title NULLS FIRST, season_key NULLS FIRST LIMIT 1)
SELECT count(*) = 0 AS published,
       count(*) AS rejected_seasons,
       (SELECT title FROM first_fault) AS first_title,
       (SELECT season_key FROM first_fault) AS first_season_key,
       (SELECT reason FROM first_fault) AS first_reason,
       CASE WHEN count(*) = 0 THEN (SELECT count(*) FROM reported) END AS report_rows
FROM faults
