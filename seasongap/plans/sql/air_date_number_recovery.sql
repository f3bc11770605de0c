WITH numbered AS (
  SELECT DISTINCT series_id, first_aired, season, episode
  FROM english WHERE season IS NOT NULL AND episode IS NOT NULL
),
alone AS (SELECT * FROM numbered QUALIFY count(*) OVER (PARTITION BY series_id, first_aired) = 1),
misnumbered AS (SELECT * FROM library ANTI JOIN numbered USING (series_id, season, episode))
SELECT DISTINCT idepisode, a.*
FROM misnumbered m JOIN alone a ON a.series_id = m.series_id AND a.first_aired::VARCHAR = m.c05
