-- The posts that are new against the saved state.
-- uses: judged_fetches
SELECT item_id, run_no, platform, page, pos, post_key
FROM judged_fetches
WHERE post_key <> '' AND NOT known AND (boundary_pos IS NULL OR pos < boundary_pos)
