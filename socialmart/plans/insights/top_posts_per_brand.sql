-- Each brand's three most liked posts per platform, against its median post.
-- uses: current_posts
SELECT platform, page, (row_number() OVER (brand ORDER BY likes DESC, post_id))::INT AS place,
       post_id, campaign_category, likes, median(likes::DOUBLE) OVER brand AS median_likes,
       likes / nullif(median_likes, 0) AS lift
FROM current_posts
WHERE likes IS NOT NULL
WINDOW brand AS (PARTITION BY platform, page)
QUALIFY place <= 3
