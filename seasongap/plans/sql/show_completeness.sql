SELECT title, count(*) AS checked_seasons,
       count(*) FILTER (local_count < aired_count) AS incomplete_seasons,
       sum(aired_count)::BIGINT AS aired_total,
       sum(greatest(aired_count - local_count, 0))::BIGINT AS shortfall,
       1 - shortfall / nullif(aired_total, 0) AS completeness
FROM coverage GROUP BY title
