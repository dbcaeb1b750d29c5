-- Each tracked page's state after all landed runs.
-- uses: seeded_pages, applied_fetches
WITH finals AS (
    SELECT platform, page, arg_max(seen, step) AS seen, arg_max(len(known), step) AS known_count,
           sum(posts)::BIGINT AS new_posts, sum(comments)::BIGINT AS new_comments,
           count(*) FILTER (NOT boundary_found) AS missed_boundaries
    FROM applied_fetches
    GROUP BY platform, page
)
SELECT platform, page, seen AS last_seen_post_id, known_count,
       posts_scraped + new_posts AS posts_scraped,
       comments_scraped + new_comments AS comments_scraped,
       new_posts, new_comments, missed_boundaries
FROM seeded_pages JOIN finals USING (platform, page)
