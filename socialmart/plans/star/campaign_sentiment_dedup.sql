-- Campaign performance with each fact row's likes and comment count taken once.
-- uses: campaign_sentiment, fact_posts, dim_campaign
WITH true_totals AS (
    SELECT campaign_category, sum(likes)::BIGINT AS likes, sum(comments_count)::BIGINT AS comments
    FROM fact_posts JOIN dim_campaign USING (campaign_id)
    GROUP BY campaign_category
)
SELECT campaign_sentiment.* REPLACE (likes AS total_likes, comments AS total_comments)
FROM campaign_sentiment JOIN true_totals USING (campaign_category)
