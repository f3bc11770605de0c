SELECT CASE WHEN age <= 7 THEN '1-7' WHEN age <= 30 THEN '8-30'
            WHEN age <= 365 THEN '31-365' ELSE '366+' END AS age_band,
       count(*) AS aired_episodes, count(*) FILTER (NOT owned) AS missing_episodes,
       count(DISTINCT series_id) FILTER (NOT owned) AS affected_series
FROM (SELECT *, DATE '2020-06-01' - first_aired AS age FROM collected)
GROUP BY ALL
