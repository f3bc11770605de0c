SELECT row_number() OVER (ORDER BY aired_count - local_count, aired_count DESC,
                                   title NULLS FIRST, season_key)::INT AS place,
       title, season_key, aired_count, aired_count - local_count AS shortfall
FROM coverage WHERE local_count < aired_count
QUALIFY place <= 100
