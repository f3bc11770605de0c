WITH content AS (
  SELECT *, count(*) OVER (PARTITION BY idshow) AS size
  FROM (SELECT DISTINCT idshow, c00, c05 FROM library WHERE c00 <> '' AND c05 <> '')
  QUALIFY size >= 3
)
SELECT a.idshow AS idshow_a, b.idshow AS idshow_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM content a JOIN content b USING (c00, c05)
WHERE a.idshow < b.idshow
GROUP BY a.idshow, b.idshow, a.size, b.size HAVING similarity >= 0.8
