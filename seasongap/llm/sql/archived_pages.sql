WITH payloads AS (
  SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
         sha256(coalesce(html, '')) AS payload_digest
  FROM pages
),
ranked AS (
  SELECT *, first(page_id) OVER copies AS original,
         payload_bytes >= 100 AND row_number() OVER copies > 1 AS is_revisit
  FROM payloads WINDOW copies AS (PARTITION BY payload_digest ORDER BY page_id NULLS LAST)
)
SELECT page_id, payload_bytes, payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, original, NULL) AS refers_to
FROM ranked
