-- uses: named_paths
SELECT path, stem, version, string_split(period, '-')[1] AS period_year,
       string_split(period, '-')[2] AS period_month
FROM named_paths SEMI JOIN file_listing USING (path)
