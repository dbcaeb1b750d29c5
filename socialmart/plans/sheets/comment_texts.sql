-- The upper-cased text of every comment row, which keywords are looked for in.
SELECT 'Facebook' AS platform, sheet_row, upper(comment_text) AS text FROM fb_comments
UNION ALL
SELECT 'Instagram', sheet_row, upper(comment_text) FROM ig_comments
