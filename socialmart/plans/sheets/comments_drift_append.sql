-- How full each column is once the flattened comments are appended to the comment sheets.
-- uses: ingest_fb_comments, ingest_ig_comments
WITH sides AS (
    SELECT 'fb_comments' AS sheet, 'sheet' AS side, count(*) AS side_rows,
           count(nullif(COLUMNS(*)::VARCHAR, ''))
    FROM (SELECT * RENAME (comment_id_treated AS comment_id) FROM fb_comments)
    UNION ALL BY NAME
    SELECT 'fb_comments' AS sheet, 'new' AS side, count(*) AS side_rows,
           count(nullif(COLUMNS(* EXCLUDE (post_item_id, item_id))::VARCHAR, ''))
    FROM ingest_fb_comments
    UNION ALL BY NAME
    SELECT 'ig_comments' AS sheet, 'sheet' AS side, count(*) AS side_rows,
           count(nullif(COLUMNS(*)::VARCHAR, ''))
    FROM ig_comments
    UNION ALL BY NAME
    SELECT 'ig_comments' AS sheet, 'new' AS side, count(*) AS side_rows,
           count(nullif(COLUMNS(* EXCLUDE (post_item_id, idx))::VARCHAR, ''))
    FROM ingest_ig_comments
),
sizes AS (SELECT sheet, sum(side_rows)::BIGINT AS row_count FROM sides GROUP BY sheet)
SELECT sheet, column_name, if(count(*) = 2, 'both', min(side)) AS origin, row_count,
       sum(cells)::BIGINT AS filled
FROM (UNPIVOT sides ON COLUMNS(* EXCLUDE (sheet, side, side_rows))
      INTO NAME column_name VALUE cells)
JOIN sizes USING (sheet)
GROUP BY sheet, column_name, row_count
