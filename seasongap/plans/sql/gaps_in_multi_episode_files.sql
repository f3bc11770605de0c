WITH tags AS (
  SELECT series_id, idepisode,
         regexp_extract_all(
           regexp_extract(strfilename, '[Ss]\d{1,4}[Ee]\d{1,4}(-?[Ee]\d{1,4})+'), '\d+'
         )::INT[] AS numbers
  FROM held
)
SELECT a.series_id, season, episode, min(idepisode) AS idepisode
FROM aired a JOIN tags t ON t.series_id = a.series_id AND season = numbers[1]
WHERE NOT owned AND episode BETWEEN numbers[2] AND numbers[-1]
GROUP BY ALL
