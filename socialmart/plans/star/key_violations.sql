-- The repeated and the orphaned key values of the star.
-- uses: dim_date, fact_posts, dim_comments
SELECT 'duplicate' AS kind, 'fact_posts' AS table_name, 'post_id' AS column_name,
       post_id::VARCHAR AS key_value, count(*) AS row_count, count(DISTINCT f) AS distinct_rows
FROM fact_posts f GROUP BY post_id HAVING count(post_id) > 1
UNION ALL
SELECT 'duplicate', 'dim_comments', 'comment_id', comment_id, count(*), count(DISTINCT c)
FROM dim_comments c GROUP BY comment_id HAVING count(comment_id) > 1
UNION ALL
SELECT 'orphan', 'fact_posts', 'date_key', date_key::VARCHAR, count(*), count(DISTINCT f)
FROM fact_posts f ANTI JOIN dim_date USING (date_key)
WHERE date_key IS NOT NULL GROUP BY date_key
UNION ALL
SELECT 'orphan', 'dim_comments', 'date_key', date_key::VARCHAR, count(*), count(DISTINCT c)
FROM dim_comments c ANTI JOIN dim_date USING (date_key)
WHERE date_key IS NOT NULL GROUP BY date_key
UNION ALL
SELECT 'orphan', 'dim_comments', 'post_id', post_id::VARCHAR, count(*), count(DISTINCT c)
FROM dim_comments c ANTI JOIN fact_posts USING (post_id)
WHERE post_id IS NOT NULL GROUP BY post_id
