-- The landed items within the limits of each kind of load.
WITH placed AS (
    SELECT 'post_payloads' AS source, item_id,
           row_number() OVER (listing ORDER BY item_id) - 1 AS pos,
           count(*) OVER listing AS group_size
    FROM post_payloads WINDOW listing AS (PARTITION BY run_no, platform, page)
    UNION ALL
    SELECT 'comment_payloads', item_id, row_number() OVER (thread ORDER BY item_id) - 1,
           count(*) OVER thread
    FROM comment_payloads WINDOW thread AS (PARTITION BY run_no, post_url)
)
SELECT 'full' AS load_mode, * FROM placed WHERE pos < 50
UNION ALL
SELECT 'incremental', * FROM placed WHERE pos < 10 OR source = 'comment_payloads'
