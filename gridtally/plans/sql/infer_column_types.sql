-- uses: file_records, header_columns
WITH filled_cells AS (
    SELECT family, unnest(map_keys(cell)) AS column_name, unnest(map_values(cell)) AS text
    FROM file_records
    WHERE NOT overlong
), typed AS (
    SELECT *, CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                   THEN text::DOUBLE END AS number
    FROM filled_cells
)
SELECT family, column_name,
       CASE WHEN count(text) = 0 THEN 'double'
            WHEN bool_and(regexp_full_match(text, ' *[+-]?\d{1,18} *')) THEN 'long'
            WHEN count(number) = count(text) THEN 'double'
            WHEN bool_and(lower(text) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(text) AS filled, count(number) AS numbers,
       min(number) AS least_number, max(number) AS greatest_number
FROM (SELECT DISTINCT family, column_name FROM header_columns)
LEFT JOIN typed USING (family, column_name)
GROUP BY family, column_name
