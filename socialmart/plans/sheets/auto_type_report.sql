-- The narrowest type that fits every nonempty value of each text column.
-- uses: sheet_cells
WITH cells AS (
    SELECT sheet, column_name, nullif(text, '') AS value,
           value SIMILAR TO '-?(0|[1-9]\d{0,17})' AS is_integer,
           try_cast(value AS BIGINT) AS number
    FROM sheet_cells
    WHERE kind = 'VARCHAR'
)
SELECT sheet, column_name,
       CASE WHEN count(value) = 0 THEN 'empty'
            WHEN bool_and(is_integer AND number BETWEEN 0 AND 255) THEN 'byte'
            WHEN bool_and(is_integer AND number BETWEEN -32768 AND 32767) THEN 'int16'
            WHEN bool_and(is_integer AND number BETWEEN -2147483648 AND 2147483647) THEN 'int32'
            WHEN bool_and(is_integer) THEN 'int64'
            WHEN bool_and(value SIMILAR TO '-?(0|[1-9]\d{0,17})(\.\d+)?') THEN 'double'
            WHEN bool_and(value SIMILAR TO '\d{4}-\d\d-\d\d')
                 AND count(try_strptime(value, '%x')) = count(value) THEN 'date'
            WHEN bool_and(value SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                 AND count(try_strptime(value, '%x %X')) = count(value) THEN 'datetime'
            WHEN bool_and(value SIMILAR TO '[\x00-\xFF]*') THEN 'text'
            ELSE 'unicode_text' END AS chosen_type,
       count(value) AS filled,
       coalesce(max(length(value)), 0)::INT AS max_length
FROM cells
GROUP BY sheet, column_name
