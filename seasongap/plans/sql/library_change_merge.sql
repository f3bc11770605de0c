SELECT DISTINCT * FROM changed_entries
