-- The Facebook comments, typed, with their exploration intent.
-- uses: typed_comments, exploration_intents
SELECT s.sheet_row, s.platform, s.page, t.post_id, comment_id_treated, comment_author,
       t.commented_at AS comment_date, s.comment_text,
       try_cast(floor(try_cast(
           regexp_extract(s.comment_likes, '^[[:space:]]*(-?\d+(\.\d+)?)[[:space:]]*$', 1)
           AS DECIMAL(38, 18))) AS BIGINT) AS comment_likes,
       t.scraped_at, explore_intent AS comment_intent
FROM typed_comments t
JOIN exploration_intents USING (platform, sheet_row)
JOIN fb_comments s ON t.platform = 'Facebook' AND t.sheet_row = s.sheet_row
