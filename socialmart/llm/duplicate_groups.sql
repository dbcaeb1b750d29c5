-- Groups of near-duplicate documents, from the exact similarity of all pairs that share a shingle.
WITH RECURSIVE texts AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([words[n:n + 4] FOR n IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts
    WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized one JOIN sized other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
),
reachable AS (
    SELECT doc_id AS origin, doc_id FROM documents
    UNION
    SELECT origin, other_id FROM reachable JOIN links USING (doc_id)
)
SELECT origin AS doc_id,
       (SELECT count(*) FROM shingles WHERE shingles.doc_id = origin) AS n_shingles,
       min(reachable.doc_id) AS component_id, origin = min(reachable.doc_id) AS kept
FROM reachable
GROUP BY origin
