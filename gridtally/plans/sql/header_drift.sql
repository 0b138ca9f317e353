-- uses: file_lines
WITH layouts AS (
    SELECT family, line AS header_line, count(*) AS files,
           list_filter(cells, lambda name, place: list_position(cells, name) = place) AS names
    FROM file_lines
    WHERE row_in_file = -1
    GROUP BY family, line, cells
), compared AS (
    SELECT *, row_number() OVER by_use = 1 AS is_usual, first(names) OVER by_use AS usual
    FROM layouts
    WINDOW by_use AS (PARTITION BY family ORDER BY files DESC, header_line)
)
SELECT family, header_line, files, is_usual,
       list_sort(list_filter(names, lambda name: NOT list_contains(usual, name))) AS added,
       list_sort(list_filter(usual, lambda name: NOT list_contains(names, name))) AS dropped,
       list_filter(names, lambda name: list_contains(usual, name))
           <> list_filter(usual, lambda name: list_contains(names, name)) AS reordered
FROM compared
