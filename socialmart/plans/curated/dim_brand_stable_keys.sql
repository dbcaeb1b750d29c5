-- Brand keys when the brands scraped before April 2026 were numbered first.
-- uses: typed_posts
WITH brands AS (
    SELECT page AS brand_name, count(*) FILTER (scraped_at < TIMESTAMP '2026-04-01') = 0 AS is_new
    FROM typed_posts WHERE page IS NOT NULL GROUP BY page
)
SELECT (row_number() OVER (ORDER BY is_new, brand_name))::INT AS brand_id, * FROM brands
