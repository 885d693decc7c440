WITH split AS (
  SELECT kind, id,
         regexp_extract_all(
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents
        UNION ALL SELECT 'item', item_id, text FROM benchmark)
), widths AS (
  SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE kind = 'item' AND len(words) > 0
), windows AS (
  SELECT kind, id, width, unnest(range(1, len(words) - width + 2)) AS start,
         unnest([array_to_string(words[i : i + width - 1], ' ')
                 FOR i IN range(1, len(words) - width + 2)]) AS passage
  FROM split JOIN widths ON kind = 'document' OR width = least(len(words), 10)
), hits AS (
  SELECT document.id AS doc_id, item.id::VARCHAR AS item_id,
         unnest(range(document.start, document.start + document.width)) AS place
  FROM windows document JOIN windows item USING (passage)
  WHERE document.kind = 'document' AND item.kind = 'item'
)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM split LEFT JOIN hits ON id = hits.doc_id
WHERE kind = 'document'
GROUP BY 1, 2
