-- Both comment sheets under one typed schema.
WITH cells AS (
    SELECT 'Facebook' AS platform, sheet_row, page, comment_id_treated AS comment_id,
           try_cast(floor(post_id) AS BIGINT) AS post_id, comment_date AS written,
           comment_author AS author, comment_text,
           try_cast(regexp_extract(comment_likes, '^[[:space:]]*(-?\d+(\.\d+)?)[[:space:]]*$', 1)
                    AS DOUBLE) AS likes,
           scraped_at
    FROM fb_comments
    UNION ALL
    SELECT 'Instagram', sheet_row, page, comment_id,
           try_cast(regexp_extract(post_id, '^\d+$') AS BIGINT), comment_posted_at,
           author_username, comment_text, comment_likes, scraped_at
    FROM ig_comments
)
SELECT platform, sheet_row, page, left(comment_id, 100) AS comment_id, post_id,
       try_strptime(regexp_extract(written, '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d'),
                    ['%xT%X', '%x %X']) AS commented_at,
       strftime(try_strptime(regexp_extract(written, '^\d{4}-\d\d-\d\d'), '%x'),
                '%Y%m%d')::INT AS date_key,
       lower(author) AS author_username,
       comment_text,
       coalesce(try_cast(floor(likes) AS INT), 0) AS comment_likes,
       try_strptime(regexp_extract(scraped_at, '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d'),
                    ['%xT%X', '%x %X']) AS scraped_at
FROM cells
