-- The readable post items. `given` maps each field that holds a value to its text, and `counts`
-- each integer field to its number.
WITH objects AS (
    SELECT *, try_cast(payload AS JSON) AS doc FROM post_payloads WHERE json_type(doc) = 'OBJECT'
),
fields AS (
    SELECT item_id,
           map_from_entries(list((e.key, e.value ->> '$'))
               FILTER (e.value::VARCHAR NOT IN ('null', '""', '0', '[]', '{}'))) AS given,
           map_from_entries(list((e.key, try_cast(e.value AS BIGINT)))
               FILTER (e.type LIKE '%BIGINT')) AS counts
    FROM objects, json_each(doc) e
    GROUP BY item_id
)
SELECT * FROM objects LEFT JOIN fields USING (item_id)
