-- Each page's saved keys and counter against the sheets.
-- uses: progress_rows, existing_keys
WITH sheets AS (
    SELECT platform, page, list(post_key) AS sheet_keys, sum(row_count - 1) AS repeats
    FROM existing_keys GROUP BY ALL
)
SELECT platform, page, file_id IS NOT NULL AS has_state,
       coalesce(len(list_intersect(scraped_post_ids, sheet_keys)), 0) AS in_both,
       coalesce(len(scraped_post_ids), 0) - in_both AS only_in_state,
       coalesce(len(sheet_keys), 0) - in_both AS only_in_sheet,
       coalesce(repeats, 0)::BIGINT AS repeated_rows,
       posts_scraped - len(scraped_post_ids) AS counter_gap
FROM progress_rows FULL JOIN sheets USING (platform, page)
