-- The tracked pages that are not completed.
-- uses: progress_rows
SELECT platform, page, min(page_url) AS page_url, if(file_id IS NULL, 'new', 'unfinished') AS status
FROM page_targets LEFT JOIN progress_rows USING (platform, page)
WHERE completed IS NOT TRUE
GROUP BY ALL
