-- Every record, with its non-missing cells by header name.
-- uses: file_lines
SELECT record.*, header.cells AS names, len(record.cells) > len(header.cells) AS overlong,
       map_from_entries(list_filter(
           list_transform(list_sort(list_distinct(header.cells)),
                          lambda name: {k: name, v: record.cells[list_position(header.cells, name)]}),
           lambda entry: entry.v NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'NULL', 'null')
       )) AS cell
FROM file_lines record JOIN file_lines header USING (path)
WHERE record.row_in_file >= 0 AND header.row_in_file = -1
