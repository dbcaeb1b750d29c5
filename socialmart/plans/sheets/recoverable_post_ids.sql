-- The post rows without a usable id, and the one id that their address has elsewhere.
-- uses: typed_posts, fetched_posts
WITH cells AS (
    SELECT 'Facebook' AS platform, sheet_row, post_url, post_id AS stored_id FROM fb_posts
    UNION ALL
    SELECT 'Instagram', sheet_row, post_url, post_id FROM ig_posts
),
stored AS (SELECT cells.*, post_id FROM cells JOIN typed_posts USING (platform, sheet_row)),
agreed AS (
    SELECT platform, post_url, any_value(post_id) AS post_id
    FROM (SELECT * FROM stored UNION ALL BY NAME SELECT * FROM fetched_posts)
    WHERE post_url <> ''
    GROUP BY platform, post_url
    HAVING count(DISTINCT post_id) = 1
)
SELECT platform, sheet_row, post_url, stored_id, agreed.post_id
FROM stored LEFT JOIN agreed USING (platform, post_url)
WHERE stored.post_id IS NULL
