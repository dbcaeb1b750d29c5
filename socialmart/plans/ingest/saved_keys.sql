-- The known keys of the saved state, one per row.
-- uses: progress_rows
SELECT platform, page, unnest(scraped_post_ids) AS post_key FROM progress_rows
