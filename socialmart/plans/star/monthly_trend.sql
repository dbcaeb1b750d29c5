-- Each brand's monthly totals and the rolling average of its likes.
-- uses: fact_posts, dim_brand, dim_date
WITH months AS (
    SELECT brand_name, year, month_num, month_name, count(post_id) AS posts_count,
           sum(likes)::BIGINT AS monthly_likes, sum(comments_count)::BIGINT AS monthly_comments
    FROM fact_posts JOIN dim_brand USING (brand_id) JOIN dim_date USING (date_key)
    GROUP BY ALL
)
SELECT *, trunc(avg(monthly_likes) OVER recent)::BIGINT AS rolling_3month_avg_likes
FROM months
WINDOW recent AS (PARTITION BY brand_name ORDER BY year, month_num ROWS 2 PRECEDING)
