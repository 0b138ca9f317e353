-- The paths of both file tables that lie in a month folder, taken apart.
WITH segments AS (
    SELECT path, string_split(path, '/') AS segment
    FROM (SELECT path FROM file_listing UNION SELECT path FROM raw_files)
)
SELECT path, segment[1] AS agent, segment[4] AS period, segment[5] AS file_name,
       string_split(file_name, '.')[1] AS stem,
       regexp_extract(stem, '^[^0-9]*') AS family,
       substr(stem, length(family) + 1) AS serial,
       string_split(file_name, '.')[2] AS version,
       len(string_split(file_name, '.')) = 2 AND family <> '' AND serial <> '' AND version <> ''
           AS is_valid,
       split_part(period, '-', 1) || '-' || left(serial, 2) || '-' || right(serial, 2) AS date_text,
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d')
            THEN TRY_CAST(date_text AS DATE) END AS reading_date
FROM segments
WHERE len(segment) = 5 AND segment[2:3] = ['SIC', 'COMERCIA'] AND NOT list_contains(segment, '')
