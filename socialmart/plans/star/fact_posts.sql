-- The post fact table.
-- uses: traced_facts
SELECT * EXCLUDE sheet_row FROM traced_facts
