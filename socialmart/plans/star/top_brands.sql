-- The three brands with the most likes.
-- uses: fact_posts, dim_brand
SELECT brand_name, count(post_id) AS total_posts, sum(likes)::BIGINT AS total_likes,
       sum(shares)::BIGINT AS total_shares, sum(comments_count)::BIGINT AS total_comments,
       try_cast(round(sum(likes) / nullif(count(post_id), 0)) AS INT) AS avg_likes_per_post
FROM fact_posts JOIN dim_brand USING (brand_id)
GROUP BY brand_name
ORDER BY total_likes DESC NULLS LAST, brand_name
LIMIT 3
