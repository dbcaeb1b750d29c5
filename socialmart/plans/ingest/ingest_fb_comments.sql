-- Raw rows of the landed Facebook comments.
-- uses: ingest_fb_posts, comment_objects
SELECT p.item_id AS post_item_id, c.item_id, platform, page, post_id,
       coalesce(given['commentId'], given['id'], '') AS comment_id,
       coalesce(given['profileName'], given['author'], 'Unknown') AS comment_author,
       coalesce(given['date'], '') AS comment_date,
       coalesce(left(given['text'], 500), '') AS comment_text,
       coalesce(given['likesCount'], given['likes'], '0') AS comment_likes,
       fetched_at AS scraped_at
FROM ingest_fb_posts p JOIN comment_objects c USING (run_no, post_url)
WHERE post_url <> ''
