-- The page names that differ from the usual spelling only by case or outer spaces.
-- uses: typed_posts
WITH spellings AS (SELECT page, count(*) AS post_rows FROM typed_posts GROUP BY page)
SELECT page, (
    SELECT first(other.page ORDER BY other.post_rows DESC, other.page)
    FROM spellings other
    WHERE lower(trim(other.page, ' ')) = lower(trim(spellings.page, ' '))
) AS usual_name, post_rows
FROM spellings
WHERE page <> usual_name
