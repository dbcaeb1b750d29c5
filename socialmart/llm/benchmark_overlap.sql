-- Each document's words that lie in a window of a benchmark item, found by trying every position.
WITH texts AS (
    SELECT doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           is_item
    FROM (SELECT doc_id, text, false AS is_item FROM documents
          UNION ALL BY NAME
          SELECT item_id, text, true AS is_item FROM benchmark)
),
windows AS (
    SELECT item_id, least(len(words), 13) AS size,
           unnest([words[n:n + 12] FOR n IN range(1, greatest(len(words) - 11, 2))]) AS phrase
    FROM texts
    WHERE is_item AND len(words) > 0
),
stretches AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([words[n:n + size - 1] FOR n IN range(1, len(words) - size + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT size FROM windows)
    WHERE NOT is_item
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS words_hit,
           list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM stretches JOIN windows USING (phrase), range(start, start + size) AS places(place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
