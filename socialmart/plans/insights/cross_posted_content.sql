-- The Facebook and Instagram posts that carry one message and are each other's nearest in time.
-- uses: current_posts
WITH fb AS (
    SELECT p.*, post_text FROM current_posts p JOIN fb_posts USING (sheet_row)
    WHERE p.platform = 'Facebook' AND post_text <> ''
),
ig AS (
    SELECT p.*, caption FROM current_posts p JOIN ig_posts USING (sheet_row)
    WHERE p.platform = 'Instagram'
)
SELECT page, fb.post_id AS fb_post_id, ig.post_id AS ig_post_id, fb.campaign_category,
       date_diff('second', fb.posted_at, ig.posted_at) AS lag_seconds,
       fb.likes AS fb_likes, ig.likes AS ig_likes, fb.comments_count AS fb_comments_count,
       ig.comments_count AS ig_comments_count, ig.likes / nullif(fb.likes, 0) AS likes_ratio
FROM fb JOIN ig USING (page)
WHERE starts_with(caption, post_text) AND abs(lag_seconds) <= 86400
QUALIFY row_number() OVER (PARTITION BY fb.post_id ORDER BY abs(lag_seconds), ig.post_id) = 1
    AND row_number() OVER (PARTITION BY ig.post_id ORDER BY abs(lag_seconds), fb.post_id) = 1
