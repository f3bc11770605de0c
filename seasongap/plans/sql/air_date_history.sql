WITH states AS (
  SELECT entry_id, NULL::TIMESTAMP AS valid_from, true AS present, first_aired FROM catalog_episodes
  UNION ALL
  (SELECT entry_id, changed_at, change_kind <> 'remove',
          CASE WHEN change_kind <> 'remove' THEN first_aired END
   FROM catalog_changes
   QUALIFY row_number() OVER (PARTITION BY entry_id, changed_at ORDER BY change_id DESC) = 1)
),
turns AS (
  SELECT * FROM states
  WINDOW timeline AS (PARTITION BY entry_id ORDER BY valid_from NULLS FIRST)
  QUALIFY present IS DISTINCT FROM lag(present) OVER timeline
       OR first_aired IS DISTINCT FROM lag(first_aired) OVER timeline
)
SELECT entry_id, (count(*) FILTER (present) OVER timeline)::INT AS period_no, first_aired,
       valid_from, lead(valid_from) OVER timeline AS valid_to
FROM turns
WINDOW timeline AS (PARTITION BY entry_id ORDER BY valid_from NULLS FIRST)
QUALIFY present
