-- The sheet rows that the star leaves out, and why.
SELECT 'fb_posts' AS sheet, sheet_row, page, 'no_brand' AS reason FROM fb_posts WHERE page IS NULL
UNION ALL
SELECT 'ig_posts', sheet_row, page, 'no_brand' FROM ig_posts WHERE page IS NULL
UNION ALL
SELECT 'fb_comments', sheet_row, page, if(comment_text <> '', 'no_date', 'no_text')
FROM fb_comments
WHERE coalesce(comment_text, '') = '' OR comment_date IS NULL
UNION ALL
SELECT 'ig_comments', sheet_row, page, if(comment_text <> '', 'no_date', 'no_text')
FROM ig_comments
WHERE coalesce(comment_text, '') = '' OR comment_posted_at IS NULL
