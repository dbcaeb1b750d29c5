-- The three standard reports, with one row for each report row and measure.
-- uses: top_brands, campaign_sentiment, monthly_trend
SELECT 'top_brands' AS report, brand_name AS subject, 0 AS month_key, measure, measure_value
FROM top_brands UNPIVOT INCLUDE NULLS (measure_value FOR measure IN (
    total_posts, total_likes, total_shares, total_comments, avg_likes_per_post))
UNION ALL
SELECT 'campaign_sentiment', campaign_category, 0, measure, measure_value
FROM campaign_sentiment UNPIVOT INCLUDE NULLS (measure_value FOR measure IN (
    total_posts, total_likes, total_comments, sales_inquiries, restock_requests, complaints,
    positive))
UNION ALL
SELECT 'monthly_trend', brand_name, year * 100 + month_num, measure, measure_value
FROM monthly_trend UNPIVOT INCLUDE NULLS (measure_value FOR measure IN (
    posts_count, monthly_likes, monthly_comments, rolling_3month_avg_likes))
