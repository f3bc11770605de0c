WITH pairs AS (
  SELECT DISTINCT idshow, c00 AS episode_name, TRY_CAST(c05 AS DATE) AS first_aired FROM library
  WHERE c00 <> '' AND regexp_full_match(c05, '\d{4}-\d\d-\d\d') AND c05 > '0001' AND first_aired IS NOT NULL
),
counted AS (
  SELECT idshow, series_id AS keyed_series_id, count(episode_name) AS pair_count
  FROM shows LEFT JOIN pairs USING (idshow) GROUP BY ALL
),
fitting AS (
  SELECT idshow, pair_count, series_id, count(DISTINCT (episode_name, first_aired)) AS support,
         series_id IS NOT DISTINCT FROM keyed_series_id AS is_keyed
  FROM pairs JOIN english USING (episode_name, first_aired) JOIN counted USING (idshow)
  GROUP BY ALL HAVING 2 * support > pair_count
),
evident AS (
  SELECT idshow, series_id, support, if(is_keyed, 'confirmed', 'other_series') AS found
  FROM fitting f
  WHERE is_keyed OR pair_count >= 3 AND NOT EXISTS (
    FROM fitting r
    WHERE r.idshow = f.idshow AND r.series_id <> f.series_id AND (r.is_keyed OR r.support >= f.support))
)
SELECT idshow, keyed_series_id, pair_count, coalesce(found, 'undecided') AS verdict,
       series_id AS evident_series_id, support
FROM counted LEFT JOIN evident USING (idshow)
