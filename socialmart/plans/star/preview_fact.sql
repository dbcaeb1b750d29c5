-- The first five fact rows.
-- uses: fact_posts
SELECT * FROM fact_posts ORDER BY ALL NULLS LAST LIMIT 5
