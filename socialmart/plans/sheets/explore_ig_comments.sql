-- The Instagram comments, repaired and typed, with their exploration intent.
-- uses: typed_comments, exploration_intents
SELECT s.sheet_row, s.platform, s.page, t.post_id, post_url,
       try_cast(regexp_extract(replace(s.comment_id, '''', ''), '^\d+$') AS BIGINT) AS comment_id,
       s.comment_text, s.author_username,
       try_cast(regexp_extract(author_id, '^\d+$') AS BIGINT) AS author_id,
       author_profile_pic_url, is_verified, is_private,
       try_cast(floor(s.comment_likes) AS BIGINT) AS comment_likes,
       try_cast(floor(replies_count) AS BIGINT) AS replies_count,
       t.commented_at AS comment_posted_at, t.scraped_at, explore_intent AS customer_intent
FROM typed_comments t
JOIN exploration_intents USING (platform, sheet_row)
JOIN ig_comments s ON t.platform = 'Instagram' AND t.sheet_row = s.sheet_row
