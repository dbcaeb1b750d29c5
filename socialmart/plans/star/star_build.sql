-- The counts of the five star tables.
-- uses: dim_date, dim_brand, dim_campaign, fact_posts, dim_comments
SELECT 'dim_date' AS table_name, count(*) AS row_count, count(DISTINCT date_key) AS distinct_keys,
       NULL::BIGINT AS total_likes
FROM dim_date
UNION ALL
SELECT 'dim_brand', count(*), count(DISTINCT brand_id), NULL FROM dim_brand
UNION ALL
SELECT 'dim_campaign', count(*), count(DISTINCT campaign_id), NULL FROM dim_campaign
UNION ALL
SELECT 'fact_posts', count(*), count(DISTINCT post_id), coalesce(sum(likes), 0)::BIGINT
FROM fact_posts
UNION ALL
SELECT 'dim_comments', count(*), count(DISTINCT comment_id), coalesce(sum(comment_likes), 0)::BIGINT
FROM dim_comments
