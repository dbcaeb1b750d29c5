-- The star's comment table.
-- uses: traced_comments
SELECT * EXCLUDE sheet_row FROM traced_comments
