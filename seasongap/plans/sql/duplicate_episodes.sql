SELECT series_id, season, episode, count(DISTINCT idepisode) AS copies,
       count(DISTINCT idshow) AS show_count,
       first(idepisode ORDER BY dateadded DESC NULLS LAST, idepisode DESC) AS keep_idepisode
FROM held WHERE series_id > 0
GROUP BY ALL HAVING copies > 1
