-- uses: file_lines
SELECT path, row_in_file, line AS record_text FROM file_lines WHERE row_in_file >= 0
