-- Every cell of the four sheets, with the type of its column.
WITH wide AS (
    SELECT 'fb_posts' AS sheet, sheet_row,
           {kind: typeof(COLUMNS(* EXCLUDE sheet_row)), text: COLUMNS(* EXCLUDE sheet_row)::VARCHAR}
    FROM fb_posts
    UNION ALL BY NAME
    SELECT 'ig_posts' AS sheet, sheet_row,
           {kind: typeof(COLUMNS(* EXCLUDE sheet_row)), text: COLUMNS(* EXCLUDE sheet_row)::VARCHAR}
    FROM ig_posts
    UNION ALL BY NAME
    SELECT 'fb_comments' AS sheet, sheet_row,
           {kind: typeof(COLUMNS(* EXCLUDE sheet_row)), text: COLUMNS(* EXCLUDE sheet_row)::VARCHAR}
    FROM fb_comments
    UNION ALL BY NAME
    SELECT 'ig_comments' AS sheet, sheet_row,
           {kind: typeof(COLUMNS(* EXCLUDE sheet_row)), text: COLUMNS(* EXCLUDE sheet_row)::VARCHAR}
    FROM ig_comments
)
SELECT sheet, sheet_row, column_name, cell.kind, cell.text
FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (sheet, sheet_row)) INTO NAME column_name VALUE cell)
