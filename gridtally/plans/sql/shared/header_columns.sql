-- The header names of each scope and family.
-- uses: file_lines
SELECT DISTINCT agent, period, version, family, unnest(cells) AS column_name
FROM file_lines
WHERE row_in_file = -1
