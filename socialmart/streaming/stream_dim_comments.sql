-- The comment table once every row has arrived.
-- uses: traced_comments
SELECT platform, sheet_row, * EXCLUDE (platform, sheet_row) FROM traced_comments
