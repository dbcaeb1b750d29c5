-- Use and average likes of each Instagram hashtag.
-- uses: current_posts
WITH tagged AS (
    SELECT DISTINCT c.post_id, c.page, c.likes,
           lower(trim(unnest(string_split(hashtags, ',')), ' ')) AS hashtag
    FROM current_posts c JOIN ig_posts USING (sheet_row)
    WHERE c.platform = 'Instagram'
),
counted AS (SELECT *, count(*) OVER (PARTITION BY hashtag, page) AS page_posts FROM tagged)
SELECT hashtag, count(*) AS posts, count(DISTINCT page) AS brands, avg(likes) AS avg_likes,
       first(page ORDER BY page_posts DESC, page) AS top_page
FROM counted
WHERE hashtag <> ''
GROUP BY hashtag
