-- The fact rows, each with the sheet row that it came from.
-- uses: typed_posts, campaign_star, dim_brand, dim_campaign
SELECT post_id, brand_id, campaign_id, date_key, likes, shares, comments_count, platform, sheet_row
FROM typed_posts
JOIN campaign_star USING (platform, sheet_row)
JOIN dim_campaign USING (campaign_category)
JOIN dim_brand ON brand_name = page
