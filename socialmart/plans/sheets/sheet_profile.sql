-- The exact profile of every sheet column.
-- uses: sheet_cells
WITH cells AS (
    SELECT *, if(kind = 'DOUBLE', try_cast(text AS DOUBLE), NULL) AS number FROM sheet_cells
)
SELECT sheet, column_name,
       count(*) AS row_count,
       count(*) - count(text) AS nulls,
       count(*) FILTER (text = '') AS empties,
       if(kind = 'DOUBLE', count(DISTINCT number), count(DISTINCT text)) AS distinct_values,
       (min(length(text)) FILTER (kind = 'VARCHAR'))::INT AS min_length,
       (max(length(text)) FILTER (kind = 'VARCHAR'))::INT AS max_length,
       min(number) FILTER (isfinite(number)) AS min_value,
       max(number) FILTER (isfinite(number)) AS max_value,
       avg(number) FILTER (isfinite(number)) AS mean_value
FROM cells
GROUP BY sheet, column_name, kind
