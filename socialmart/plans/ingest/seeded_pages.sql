-- The tracked pages' state, with the list of their known keys, once the sheets are merged in.
-- uses: progress_rows, existing_keys
WITH sheets AS (
    SELECT platform, page, list(post_key ORDER BY first_row) AS sheet_keys
    FROM existing_keys GROUP BY ALL
)
SELECT platform, page,
       list_distinct(coalesce(scraped_post_ids, []) || coalesce(sheet_keys, [])) AS known,
       greatest(coalesce(posts_scraped, 0),
                if(sheet_keys IS NULL, NULL, len(known))) AS posts_scraped,
       coalesce(comments_scraped, 0) AS comments_scraped,
       coalesce(nullif(last_seen_post_id, ''), sheet_keys[1], '') AS last_seen_post_id
FROM (SELECT DISTINCT platform, page FROM page_targets)
LEFT JOIN progress_rows USING (platform, page)
LEFT JOIN sheets USING (platform, page)
