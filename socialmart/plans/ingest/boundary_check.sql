-- Whether each fetch reached its boundary, and the unknown posts behind it.
-- uses: judged_fetches
WITH items AS (
    SELECT *, min(pos) OVER (PARTITION BY run_no, platform, page, post_key) AS first_pos
    FROM judged_fetches
)
SELECT run_no, platform, page, count(*) AS fetched, boundary_pos,
       last_seen = '' OR boundary_pos IS NOT NULL AS boundary_found,
       count(DISTINCT post_key)
           FILTER (post_key <> '' AND NOT known AND first_pos > boundary_pos) AS hidden_posts
FROM items
GROUP BY ALL
