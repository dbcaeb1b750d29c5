-- The last landed version of each comment, and whether the sheets lack it.
-- uses: comment_objects, ingest_fb_posts, ingest_ig_comments, typed_comments
WITH parents AS (
    SELECT * FROM (
        SELECT post_url, page, post_id, 1 AS landed, item_id AS place FROM ingest_fb_posts
        UNION ALL
        SELECT post_url, page, post_id, 0, sheet_row FROM fb_posts)
    WHERE post_url <> '' AND page IS NOT NULL AND regexp_full_match(post_id, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY post_url ORDER BY landed DESC, place DESC) = 1
),
candidates AS (
    SELECT 'Facebook' AS platform,
           replace(coalesce(given['commentId'], given['id'], ''), '''', '') AS comment_id,
           item_id, 0 AS idx, page, post_id,
           coalesce(given['profileName'], given['author'], 'Unknown') AS author,
           coalesce(left(given['text'], 500), '') AS comment_text
    FROM comment_objects LEFT JOIN parents USING (post_url)
    UNION ALL
    SELECT platform, replace(comment_id, '''', ''), post_item_id, idx, page, post_id,
           author_username, comment_text
    FROM ingest_ig_comments
)
SELECT * EXCLUDE idx,
       CASE WHEN EXISTS (FROM typed_comments t WHERE t.platform = c.platform
                         AND replace(t.comment_id, '''', '') = c.comment_id) THEN 'known'
            WHEN post_id IS NULL THEN 'no_post' ELSE 'appended' END AS outcome
FROM candidates c
WHERE comment_id <> '' AND NOT contains(comment_id, '_comment_')
QUALIFY row_number() OVER (PARTITION BY platform, comment_id ORDER BY item_id DESC, idx DESC) = 1
