-- The newest version of each post.
-- uses: typed_posts, campaign_star
SELECT platform, post_id, sheet_row, page, posted_at, date_key, campaign_category,
       if(likes >= 0, likes, NULL) AS likes, shares, comments_count, count(*) OVER post AS versions
FROM typed_posts JOIN campaign_star USING (platform, sheet_row)
WHERE page IS NOT NULL AND post_id IS NOT NULL
WINDOW post AS (PARTITION BY platform, post_id)
QUALIFY sheet_row = max(sheet_row) OVER post
