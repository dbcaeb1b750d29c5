-- Each brand's five rivals by shared commenters.
-- uses: current_comments
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY page) AS size
    FROM (SELECT DISTINCT page, platform, author_username FROM current_comments
          WHERE customer_intent <> 'Brand Reply' AND author_username NOT IN ('', 'unknown'))
)
SELECT a.page,
       (row_number() OVER (PARTITION BY a.page ORDER BY count(*) DESC, b.page))::INT AS place,
       b.page AS rival, count(*) AS shared_authors,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM audiences a JOIN audiences b USING (platform, author_username)
WHERE a.page <> b.page
GROUP BY a.page, b.page, a.size, b.size
QUALIFY place <= 5
