-- Volume and engagement of each brand's post formats.
-- uses: current_posts, explore_fb_posts
WITH formats AS (
    SELECT 'Facebook' AS platform, sheet_row, post_type AS format FROM explore_fb_posts
    UNION ALL
    SELECT 'Instagram', sheet_row, nullif(lower(media_type), '') FROM ig_posts
),
brands AS (SELECT platform, page, avg(likes) AS brand_likes FROM current_posts GROUP BY ALL)
SELECT platform, page, coalesce(format, 'unknown') AS post_format, count(*) AS posts,
       avg(likes) AS avg_likes, avg(comments_count) AS avg_comments,
       avg(likes) / nullif(min(brand_likes), 0) AS likes_index
FROM current_posts JOIN formats USING (platform, sheet_row) JOIN brands USING (platform, page)
GROUP BY platform, page, post_format
