-- The posts limit that each tracked page needs when runs are 360 hours apart.
-- uses: current_posts
WITH backlogs AS (
    SELECT platform, page, post.post_id, post.posted_at, count(*) AS backlog
    FROM current_posts post JOIN current_posts later USING (platform, page)
    WHERE later.posted_at >= post.posted_at AND later.posted_at < post.posted_at + INTERVAL 360 HOUR
    GROUP BY ALL
)
SELECT platform, page, count(backlog) AS posts, coalesce(max(backlog), 0) AS peak_posts,
       first(posted_at ORDER BY backlog DESC, posted_at) AS peak_from,
       peak_posts + 1 AS needed_limit, needed_limit <= 10 AS limit_suffices,
       count(*) FILTER (backlog > 10) AS posts_at_risk
FROM (SELECT DISTINCT platform, page FROM page_targets) LEFT JOIN backlogs USING (platform, page)
GROUP BY platform, page
