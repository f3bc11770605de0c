SELECT c.* EXCLUDE (last_change_id), episode_name, last_change_id
FROM changed_catalog c LEFT JOIN catalog_episodes USING (entry_id)
