-- Engagement by platform, campaign, season and weekend, with every subtotal.
-- uses: fact_posts, dim_campaign, dim_date
SELECT coalesce(f.platform, 'All') AS platform,
       coalesce(c.campaign_category, 'All') AS campaign_category,
       coalesce(d.season, 'All') AS season,
       coalesce(d.is_weekend, 'All') AS is_weekend,
       count(*) AS post_rows,
       count(DISTINCT brand_id) AS brands,
       coalesce(sum(likes), 0)::BIGINT AS total_likes,
       coalesce(sum(shares), 0)::BIGINT AS total_shares,
       coalesce(sum(comments_count), 0)::BIGINT AS total_comments,
       avg(likes) AS avg_likes
FROM fact_posts f JOIN dim_campaign c USING (campaign_id) JOIN dim_date d USING (date_key)
GROUP BY CUBE (f.platform, c.campaign_category, d.season, d.is_weekend)
HAVING count(*) > 0
