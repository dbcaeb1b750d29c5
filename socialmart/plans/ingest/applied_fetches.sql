-- Incremental ingest one fetch at a time: a page's seeded state (step 0) and each state after it.
-- uses: seeded_pages, post_keys, flattened_comments
WITH RECURSIVE fetches AS (
    SELECT platform, page, run_no,
           row_number() OVER (PARTITION BY platform, page ORDER BY run_no) AS step,
           list(post_key ORDER BY pos) AS keys,
           list({pos: pos, item_id: item_id, key: post_key}) AS items
    FROM post_keys
    GROUP BY platform, page, run_no
),
states AS (
    SELECT platform, page, 0::BIGINT AS step, NULL::BIGINT AS run_no, true AS boundary_found,
           []::BIGINT[] AS new_items, last_seen_post_id AS seen, known
    FROM seeded_pages
    UNION ALL
    SELECT platform, page, step, run_no, boundary_found,
           list_transform(fresh, lambda it: it.item_id),
           if(boundary_found AND head <> '', head, seen),
           list_distinct(known || list_transform(fresh, lambda it: it.key) || [nullif(head, '')])
    FROM (
        SELECT f.platform, f.page, f.step, f.run_no, seen, known, keys[1] AS head,
               seen = '' OR list_contains(keys, seen) AS boundary_found,
               list_filter(items, lambda it: it.key <> '' AND NOT list_contains(known, it.key)
                   AND (seen = '' OR NOT list_contains(keys[:it.pos + 1], seen))) AS fresh
        FROM states s
        JOIN fetches f ON f.platform = s.platform AND f.page = s.page AND f.step = s.step + 1
    )
),
comments AS (
    SELECT platform, page, step, count(*) AS comments
    FROM (SELECT platform, page, step, unnest(new_items) AS post_item_id FROM states)
    JOIN flattened_comments USING (post_item_id)
    GROUP BY ALL
)
SELECT states.*, len(new_items) AS posts, coalesce(comments, 0) AS comments
FROM states LEFT JOIN comments USING (platform, page, step)
