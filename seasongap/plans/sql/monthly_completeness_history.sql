WITH dates AS (
  SELECT unnest(generate_series(DATE '2018-07-01', DATE '2020-06-01', INTERVAL 1 MONTH))::DATE AS audit_date
),
held_then AS (
  SELECT audit_date, title, season_key, season, count(*) AS local_count,
         arg_min_null(series_id, series_key) AS series_id
  FROM dates, library
  WHERE (dateadded IS NULL OR dateadded < audit_date) AND season <> 0 GROUP BY ALL
),
aired_then AS (
  SELECT audit_date, series_id, season, count(*) FILTER (first_aired < audit_date) AS aired_count
  FROM dates, english GROUP BY ALL
)
SELECT audit_date, count(aired_count) AS checked_seasons,
       count(*) FILTER (local_count < aired_count) AS incomplete_seasons,
       sum(greatest(aired_count - local_count, 0))::BIGINT AS shortfall
FROM dates
LEFT JOIN held_then USING (audit_date)
LEFT JOIN aired_then USING (audit_date, series_id, season)
GROUP BY audit_date
