-- The star's comments, each with the sheet row that it came from.
-- uses: typed_comments, intent_star
WITH dated AS (
    SELECT 'Facebook' AS platform, sheet_row FROM fb_comments WHERE comment_date IS NOT NULL
    UNION ALL
    SELECT 'Instagram', sheet_row FROM ig_comments WHERE comment_posted_at IS NOT NULL
)
SELECT comment_id, post_id, date_key, author_username, customer_intent, comment_likes, platform,
       sheet_row
FROM typed_comments
JOIN intent_star USING (platform, sheet_row)
JOIN dated USING (platform, sheet_row)
WHERE comment_text <> ''
