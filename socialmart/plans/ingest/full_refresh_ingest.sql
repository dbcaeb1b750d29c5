-- Each tracked page's status and counters after the full load.
-- uses: progress_rows, post_keys, flattened_comments
WITH first_fetches AS (
    SELECT platform, page, min(run_no) AS run_no FROM post_payloads GROUP BY ALL
),
loaded AS (
    SELECT platform, page, count(DISTINCT item_id) AS posts, count(post_item_id) AS comments
    FROM post_keys
    JOIN first_fetches USING (platform, page, run_no)
    LEFT JOIN flattened_comments ON post_item_id = item_id
    GROUP BY ALL
)
SELECT platform, page, if(completed, 'skipped', 'loaded') AS status,
       if(completed, posts_scraped, coalesce(posts, 0)) AS posts_scraped,
       coalesce(comments_scraped, 0) + if(completed, 0, coalesce(comments, 0)) AS comments_scraped
FROM (SELECT DISTINCT platform, page FROM page_targets)
LEFT JOIN progress_rows USING (platform, page)
LEFT JOIN loaded USING (platform, page)
