-- What becomes of each fact and comment row when the constraints are enforced.
-- uses: dim_date, traced_facts, traced_comments
WITH post_faults AS (
    SELECT *, CASE WHEN post_id IS NULL OR date_key IS NULL THEN 'null_key'
                   WHEN date_key NOT IN (SELECT date_key FROM dim_date) THEN 'orphan' END AS fault
    FROM traced_facts
),
posts AS (
    SELECT *, coalesce(fault, if(row_number() OVER rivals = 1, 'loaded', 'duplicate')) AS outcome
    FROM post_faults
    WINDOW rivals AS (PARTITION BY post_id, fault ORDER BY sheet_row DESC, platform)
),
comment_faults AS (
    SELECT *, CASE WHEN comment_id IS NULL OR post_id IS NULL THEN 'null_key'
                   WHEN post_id NOT IN (SELECT post_id FROM posts WHERE outcome = 'loaded')
                       THEN 'orphan' END AS fault
    FROM traced_comments
)
SELECT 'fact_posts' AS table_name, platform, sheet_row, outcome FROM posts
UNION ALL
SELECT 'dim_comments', platform, sheet_row,
       coalesce(fault, if(row_number() OVER rivals = 1, 'loaded', 'duplicate'))
FROM comment_faults
WINDOW rivals AS (PARTITION BY comment_id, fault ORDER BY sheet_row DESC, platform)
