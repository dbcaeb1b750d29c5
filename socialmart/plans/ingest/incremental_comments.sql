-- The comments of the posts that are new against the saved state.
-- uses: flattened_comments, incremental_posts
SELECT post_item_id, idx, run_no, platform, page, post_key, comment_id, author, comment_text
FROM flattened_comments JOIN incremental_posts ON post_item_id = item_id
