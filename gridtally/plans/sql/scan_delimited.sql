-- uses: file_records
SELECT path, row_in_file, cells, overlong FROM file_records
