-- The violations of each of the star's eighteen constraints.
-- uses: dim_date, dim_brand, dim_campaign, fact_posts, dim_comments
WITH null_rows(table_name, column_name, violations) AS (
    SELECT 'dim_date', 'date_key', count(*) - count(date_key) FROM dim_date
    UNION ALL SELECT 'dim_brand', 'brand_id', count(*) - count(brand_id) FROM dim_brand
    UNION ALL SELECT 'dim_campaign', 'campaign_id', count(*) - count(campaign_id) FROM dim_campaign
    UNION ALL SELECT 'fact_posts', 'post_id', count(*) - count(post_id) FROM fact_posts
    UNION ALL SELECT 'fact_posts', 'brand_id', count(*) - count(brand_id) FROM fact_posts
    UNION ALL SELECT 'fact_posts', 'campaign_id', count(*) - count(campaign_id) FROM fact_posts
    UNION ALL SELECT 'fact_posts', 'date_key', count(*) - count(date_key) FROM fact_posts
    UNION ALL SELECT 'dim_comments', 'comment_id', count(*) - count(comment_id) FROM dim_comments
    UNION ALL SELECT 'dim_comments', 'post_id', count(*) - count(post_id) FROM dim_comments
),
repeated_keys(table_name, column_name, violations) AS (
    SELECT 'dim_date', 'date_key', count(*)
    FROM (SELECT 1 FROM dim_date GROUP BY date_key HAVING count(date_key) > 1)
    UNION ALL SELECT 'dim_brand', 'brand_id', count(*)
    FROM (SELECT 1 FROM dim_brand GROUP BY brand_id HAVING count(brand_id) > 1)
    UNION ALL SELECT 'dim_campaign', 'campaign_id', count(*)
    FROM (SELECT 1 FROM dim_campaign GROUP BY campaign_id HAVING count(campaign_id) > 1)
    UNION ALL SELECT 'fact_posts', 'post_id', count(*)
    FROM (SELECT 1 FROM fact_posts GROUP BY post_id HAVING count(post_id) > 1)
    UNION ALL SELECT 'dim_comments', 'comment_id', count(*)
    FROM (SELECT 1 FROM dim_comments GROUP BY comment_id HAVING count(comment_id) > 1)
),
orphan_rows(table_name, column_name, fk_name, referenced_table, violations) AS (
    SELECT 'fact_posts', 'brand_id', 'FK_Posts_Brand', 'dim_brand', count(brand_id)
    FROM fact_posts ANTI JOIN dim_brand USING (brand_id)
    UNION ALL
    SELECT 'fact_posts', 'campaign_id', 'FK_Posts_Campaign', 'dim_campaign', count(campaign_id)
    FROM fact_posts ANTI JOIN dim_campaign USING (campaign_id)
    UNION ALL
    SELECT 'fact_posts', 'date_key', 'FK_Posts_Date', 'dim_date', count(date_key)
    FROM fact_posts ANTI JOIN dim_date USING (date_key)
    UNION ALL
    SELECT 'dim_comments', 'post_id', 'FK_Comments_Post', 'fact_posts', count(post_id)
    FROM dim_comments ANTI JOIN fact_posts USING (post_id)
)
SELECT 'foreign_key' AS kind, table_name, column_name, fk_name, referenced_table,
       column_name AS referenced_column, violations
FROM orphan_rows
UNION ALL BY NAME SELECT 'primary_key' AS kind, * FROM repeated_keys
UNION ALL BY NAME SELECT 'not_null' AS kind, * FROM null_rows
