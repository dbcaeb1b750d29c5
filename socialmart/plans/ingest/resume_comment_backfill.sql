-- The comments of each page's stored Facebook posts from the 34th on.
-- uses: comment_objects
WITH posts AS (
    SELECT sheet_row, page, coalesce(post_id, '') AS post_id, post_url
    FROM fb_posts
    WHERE page IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY page ORDER BY sheet_row) > 33
),
newest_runs AS (SELECT post_url, max(run_no) AS run_no FROM comment_payloads GROUP BY post_url),
items AS (
    SELECT *, (row_number() OVER (PARTITION BY post_url ORDER BY item_id) - 1)::INT AS idx
    FROM comment_objects JOIN newest_runs USING (post_url, run_no)
)
SELECT sheet_row, idx, page, post_id,
       coalesce(given['commentId'], given['id'],
                if(post_id = '', '', post_id || '_') || 'comment_' || idx) AS comment_id,
       coalesce(given['profileName'], given['author'], 'Unknown') AS comment_author,
       coalesce(given['date'], given['timestamp'], strftime(fetched_at, '%x %X')) AS comment_date,
       coalesce(given['text'], '') AS comment_text,
       coalesce(given['likesCount'], '0') AS comment_likes
FROM posts JOIN items USING (post_url)
