-- The landed posts that have a numeric id, with their counts.
-- uses: ingest_fb_posts, ingest_ig_posts
WITH flattened AS (
    SELECT * FROM ingest_fb_posts UNION ALL BY NAME SELECT *, 0 AS shares FROM ingest_ig_posts
),
typed AS (
    SELECT item_id, run_no, platform, page, post_url, likes, shares, comments_count, scraped_at,
           try_cast(regexp_extract(post_id, '^\d+$') AS BIGINT) AS post_id
    FROM flattened
)
SELECT * FROM typed WHERE post_id IS NOT NULL
