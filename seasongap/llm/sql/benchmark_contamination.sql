WITH worded AS (
  SELECT doc_id, item_id::VARCHAR AS item_id, is_item,
         regexp_extract_all(
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT doc_id, text, false AS is_item FROM documents
        UNION ALL BY NAME
        SELECT item_id, text, true AS is_item FROM benchmark)
),
windows AS (
  SELECT DISTINCT item_id, least(len(words), 10) AS width,
         unnest([{item_start: i, phrase: words[i : i + width - 1]}
                 FOR i IN generate_series(1, len(words) - width + 1)], max_depth := 2)
  FROM worded WHERE is_item AND len(words) > 0
),
phrases AS (
  SELECT doc_id,
         unnest([{start: i, phrase: words[i : i + width - 1]}
                 FOR i IN generate_series(1, len(words) - width + 1)], max_depth := 2)
  FROM worded, (SELECT DISTINCT width FROM windows) WHERE NOT is_item
),
-- Windows that follow each other in both the document and the item form one run.
occurrences AS (
  SELECT doc_id, item_id, start, width, start - item_start AS shift,
         start - row_number() OVER (PARTITION BY doc_id, item_id, shift ORDER BY start) AS run
  FROM phrases JOIN windows USING (phrase)
),
hits AS (
  SELECT doc_id, len(list_distinct(flatten(list(range(start, start + width))))) AS covered,
         list_sort(list_distinct(list(item_id))) AS items, max(run_words) AS longest
  FROM (SELECT *, count(*) OVER (PARTITION BY doc_id, item_id, shift, run) + width - 1 AS run_words
        FROM occurrences)
  GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(covered, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AS contaminated, coalesce(longest, 0) AS longest_match
FROM worded LEFT JOIN hits USING (doc_id) WHERE NOT is_item
