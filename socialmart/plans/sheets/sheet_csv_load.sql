-- The sheets' rows as they must come back from CSV: unchanged, except that empty text is null.
-- uses: sheet_cells
WITH listed AS (
    SELECT 'fb_posts' AS sheet, sheet_row, page, post_id AS record_id, post_text AS body
    FROM fb_posts
    UNION ALL SELECT 'ig_posts', sheet_row, page, post_id, caption FROM ig_posts
    UNION ALL SELECT 'fb_comments', sheet_row, page, comment_id_treated, comment_text
              FROM fb_comments
    UNION ALL SELECT 'ig_comments', sheet_row, page, comment_id, comment_text FROM ig_comments
)
SELECT sheet, sheet_row, nullif(page, '') AS page, nullif(record_id, '') AS record_id,
       nullif(body, '') AS body, (count(*) FILTER (text <> ''))::INT AS filled_cells
FROM listed JOIN sheet_cells USING (sheet, sheet_row)
GROUP BY ALL
