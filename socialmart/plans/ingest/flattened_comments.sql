-- Both platforms' landed comments, numbered within their post item.
-- uses: ingest_fb_comments, ingest_ig_comments
SELECT post_item_id,
       (row_number() OVER (PARTITION BY post_item_id ORDER BY item_id) - 1)::INT AS idx,
       comment_id, comment_author AS author, comment_text
FROM ingest_fb_comments
UNION ALL
SELECT post_item_id, idx, comment_id, author_username, comment_text FROM ingest_ig_comments
