-- The newest version of each comment.
-- uses: labelled_comments
SELECT platform, comment_id, sheet_row, page, post_id, commented_at, author_username, comment_text,
       customer_intent, comment_likes
FROM labelled_comments
WHERE page IS NOT NULL AND comment_id <> '' AND comment_text <> ''
QUALIFY sheet_row = max(sheet_row) OVER (PARTITION BY platform, comment_id)
