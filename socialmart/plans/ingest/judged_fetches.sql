-- Each keyed item with its fetch's boundary and whether the saved state knows it.
-- uses: post_keys, progress_rows
SELECT post_keys.*,
       coalesce(last_seen_post_id, '') AS last_seen,
       coalesce(list_contains(scraped_post_ids, post_key), false) AS known,
       min(pos) FILTER (post_key = last_seen_post_id AND post_key <> '')
           OVER (PARTITION BY run_no, platform, page) AS boundary_pos
FROM post_keys LEFT JOIN progress_rows USING (platform, page)
