-- Each post's reported comment count against the comments stored.
-- uses: current_posts, current_comments
WITH counted AS (
    SELECT platform, post_id, count(*) AS comments
    FROM current_comments WHERE post_id IS NOT NULL GROUP BY ALL
)
SELECT platform, post_id, page, comments_count AS reported, coalesce(comments, 0) AS stored,
       if(reported IS NULL, NULL, greatest(reported - stored, 0)) AS missing,
       CASE WHEN sheet_row IS NULL THEN 'no_post' WHEN reported IS NULL THEN 'unknown'
            WHEN missing = 0 THEN 'complete' WHEN stored = 0 THEN 'none'
            ELSE 'partial' END AS status
FROM current_posts FULL JOIN counted USING (platform, post_id)
