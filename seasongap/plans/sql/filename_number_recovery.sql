WITH tags AS (
  SELECT *, regexp_extract_all(coalesce(
           nullif(regexp_extract(strfilename, '[Ss]\d{1,4}[Ee]\d{1,4}(\D|$)'), ''),
           regexp_extract(strfilename, '(^|\D)\d{1,2}[xX]\d{2,3}(\D|$)')
         ), '\d+')::INT[] AS numbers
  FROM entries
)
SELECT DISTINCT idepisode, season_key, episode_key, numbers[1] AS season, numbers[2] AS episode
FROM tags
WHERE len(numbers) = 2
  AND (tags.season IS DISTINCT FROM numbers[1] OR tags.episode IS DISTINCT FROM numbers[2])
