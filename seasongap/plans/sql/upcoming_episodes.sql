SELECT series_id, season, episode, first_aired, (first_aired - DATE '2020-06-01')::INT AS days_ahead,
       (SELECT count(*) FROM aired a
        WHERE a.series_id = l.series_id AND a.season = l.season AND NOT a.owned) AS season_backlog
FROM listed l SEMI JOIN held USING (series_id)
WHERE NOT owned AND first_aired BETWEEN DATE '2020-06-01' AND DATE '2020-06-30'
