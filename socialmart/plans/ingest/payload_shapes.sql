-- The sets of fields that payload objects come with, each with the first object that has it.
-- uses: landed_objects
SELECT source, array_to_string(list_sort(list_distinct(json_keys(doc))), ', ') AS fields,
       count(*) AS objects, min(item_id) AS example_item_id,
       first(doc ORDER BY item_id, idx)::VARCHAR AS example_json
FROM landed_objects
GROUP BY source, fields
