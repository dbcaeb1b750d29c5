-- Campaign performance summed over the pairs of a post and its comments.
-- uses: fact_posts, dim_campaign, dim_comments
SELECT campaign_category,
       count(DISTINCT post_id) AS total_posts,
       sum(likes)::BIGINT AS total_likes,
       sum(comments_count)::BIGINT AS total_comments,
       count(*) FILTER (customer_intent = 'Sales Inquiry') AS sales_inquiries,
       count(*) FILTER (customer_intent = 'Restock Request') AS restock_requests,
       count(*) FILTER (customer_intent = 'Customer Complaint') AS complaints,
       count(*) FILTER (customer_intent = 'Positive Engagement') AS positive
FROM fact_posts JOIN dim_campaign USING (campaign_id) LEFT JOIN dim_comments USING (post_id)
GROUP BY campaign_category
