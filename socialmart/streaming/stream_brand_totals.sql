-- Each brand's totals once every row has arrived.
-- uses: current_posts
SELECT page, count(*) AS posts, coalesce(sum(likes), 0)::BIGINT AS total_likes,
       coalesce(sum(shares), 0)::BIGINT AS total_shares,
       coalesce(sum(comments_count), 0)::BIGINT AS total_comments
FROM current_posts
GROUP BY page
