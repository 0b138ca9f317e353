-- uses: named_paths
SELECT path, stem, family, serial FROM named_paths SEMI JOIN file_listing USING (path)
