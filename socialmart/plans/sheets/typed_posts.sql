-- Both post sheets under one typed schema.
WITH cells AS (
    SELECT 'Facebook' AS platform, sheet_row, page, post_id, posted_at, likes, shares,
           comments_count, scraped_at
    FROM fb_posts
    UNION ALL
    SELECT 'Instagram', sheet_row, page, post_id, posted_at, likes, 0, comments_count, scraped_at
    FROM ig_posts
)
SELECT platform, sheet_row, page,
       try_cast(regexp_extract(post_id, '^\d+$') AS BIGINT) AS post_id,
       try_strptime(regexp_extract(posted_at, '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d'),
                    ['%xT%X', '%x %X']) AS posted_at,
       strftime(try_strptime(regexp_extract(posted_at, '^\d{4}-\d\d-\d\d'), '%x'),
                '%Y%m%d')::INT AS date_key,
       try_cast(floor(likes) AS BIGINT) AS likes,
       try_cast(floor(shares) AS BIGINT) AS shares,
       try_cast(floor(comments_count) AS BIGINT) AS comments_count,
       try_strptime(regexp_extract(scraped_at, '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d'),
                    ['%xT%X', '%x %X']) AS scraped_at
FROM cells
