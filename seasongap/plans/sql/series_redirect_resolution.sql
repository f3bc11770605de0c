SELECT old_series_id, final_series_id, hops,
       CASE WHEN hops IS NULL THEN 'cycle'
            WHEN final_series_id IN (SELECT series_id FROM catalog_episodes) THEN 'listed'
            ELSE 'dangling' END AS outcome
FROM redirects LEFT JOIN resolved USING (old_series_id)
