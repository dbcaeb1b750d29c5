-- The readable comment items. `given` maps each field that holds a value to its text.
WITH objects AS (
    SELECT *, try_cast(payload AS JSON) AS doc FROM comment_payloads WHERE json_type(doc) = 'OBJECT'
),
fields AS (
    SELECT item_id, map_from_entries(list((e.key, e.value ->> '$'))) AS given
    FROM objects, json_each(doc) e
    WHERE e.value::VARCHAR NOT IN ('null', '""', '0', '[]', '{}')
    GROUP BY item_id
)
SELECT * FROM objects LEFT JOIN fields USING (item_id)
