-- Monthly totals over all rows, and what the rows scraped since October 2026 did to each.
-- uses: typed_posts
SELECT page, date_key // 100 AS month_key, count(*) AS post_rows,
       coalesce(sum(likes), 0)::BIGINT AS likes,
       coalesce(sum(comments_count), 0)::BIGINT AS comments,
       CASE count(*) FILTER (scraped_at < TIMESTAMP '2026-10-01')
           WHEN 0 THEN 'inserted' WHEN count(*) THEN 'kept' ELSE 'updated' END AS change
FROM typed_posts
WHERE page IS NOT NULL AND date_key IS NOT NULL
GROUP BY page, month_key
