-- Five comments drawn by a hash of their cells, from the two platforms by turns.
-- uses: dim_comments
SELECT * FROM dim_comments
ORDER BY row_number() OVER (
             PARTITION BY platform
             ORDER BY md5(concat_ws('|', comment_id, post_id, date_key, author_username,
                                    customer_intent, comment_likes, platform))),
         platform
LIMIT 5
