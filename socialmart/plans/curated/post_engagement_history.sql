-- The periods during which each post's counts stood still.
-- uses: typed_posts, fetched_posts
WITH scrapes AS (
    SELECT * REPLACE (date_trunc('second', scraped_at) AS scraped_at)
    FROM (SELECT * FROM typed_posts UNION ALL BY NAME SELECT * FROM fetched_posts)
    WHERE post_id IS NOT NULL AND scraped_at IS NOT NULL
),
snapshots AS (
    SELECT *, [likes, shares, comments_count] AS counts
    FROM scrapes
    QUALIFY row_number() OVER (PARTITION BY platform, post_id, scraped_at
                               ORDER BY item_id DESC NULLS LAST, sheet_row DESC) = 1
),
changes AS (
    SELECT * FROM snapshots
    QUALIFY counts IS DISTINCT FROM
            lag(counts) OVER (PARTITION BY platform, post_id ORDER BY scraped_at)
)
SELECT platform, post_id, (row_number() OVER post)::INT AS version_no, likes, shares,
       comments_count, scraped_at AS valid_from, lead(scraped_at) OVER post AS valid_to
FROM changes
WINDOW post AS (PARTITION BY platform, post_id ORDER BY scraped_at)
