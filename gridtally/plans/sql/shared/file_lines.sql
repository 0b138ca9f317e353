-- Every line split into unquoted cells. The header has row_in_file -1.
-- uses: published_files
WITH numbered AS (
    SELECT path, agent, period, version, family, serial, file_name, reading_date,
           generate_subscripts(lines, 1) - 2 AS row_in_file, unnest(lines) AS line
    FROM published_files
)
SELECT *, list_transform(
           regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
           lambda cell: CASE WHEN regexp_full_match(cell, '"([^"]|"")*"')
                             THEN replace(substr(cell, 2, length(cell) - 2), '""', '"')
                             ELSE cell END) AS cells
FROM numbered
