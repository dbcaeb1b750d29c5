-- The stored posts once the landed fetches are merged in.
-- uses: current_posts, fetched_posts
WITH source AS (
    SELECT * REPLACE (if(likes >= 0, likes, NULL) AS likes)
    FROM fetched_posts
    WINDOW post AS (PARTITION BY platform, post_id ORDER BY run_no DESC, item_id DESC)
    QUALIFY row_number() OVER post = 1
)
SELECT platform, post_id, coalesce(t.page, s.page) AS page, coalesce(s.likes, t.likes) AS likes,
       coalesce(s.shares, t.shares) AS shares,
       coalesce(s.comments_count, t.comments_count) AS comments_count,
       CASE WHEN t.page IS NULL THEN 'inserted'
            WHEN s.page IS NULL THEN 'kept'
            WHEN coalesce(s.likes, t.likes) IS DISTINCT FROM t.likes
                 OR s.shares IS DISTINCT FROM t.shares
                 OR s.comments_count IS DISTINCT FROM t.comments_count THEN 'updated'
            ELSE 'unchanged' END AS action,
       coalesce(s.likes, t.likes) - t.likes AS likes_gained
FROM current_posts t FULL JOIN source s USING (platform, post_id)
