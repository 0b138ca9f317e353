-- The valid files that have content, with their non-empty lines.
-- uses: named_paths
SELECT *, list_filter(
           regexp_split_to_array(
               array_to_string(list_transform(regexp_extract_all(hex(content), '..'),
                                              lambda byte: chr(('0x' || byte)::INT)), ''),
               '\r?\n'),
           lambda line: line <> '') AS lines
FROM raw_files JOIN named_paths USING (path)
WHERE is_valid
