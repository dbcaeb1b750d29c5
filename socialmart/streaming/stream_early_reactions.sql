-- The comments of each post's first hour once every row has arrived.
-- uses: typed_posts, campaign_star, labelled_comments
SELECT DISTINCT platform, post_id, comment_id, campaign_category, customer_intent,
       date_diff('second', posted_at, commented_at) AS delay_seconds
FROM typed_posts
JOIN campaign_star USING (platform, sheet_row)
JOIN labelled_comments USING (platform, post_id)
WHERE comment_id <> '' AND comment_text <> '' AND delay_seconds BETWEEN 0 AND 3599
