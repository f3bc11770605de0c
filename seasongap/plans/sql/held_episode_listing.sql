SELECT row_number() OVER (ORDER BY title NULLS FIRST, season_key NULLS FIRST,
                                   episode_key NULLS FIRST, idepisode) AS line_no,
       title, season_key, episode_key, idepisode
FROM library
ORDER BY line_no
