-- uses: published_files, file_records
WITH records AS (
    SELECT agent, period, family, serial, version, map_keys(cell) AS names, map_values(cell) AS texts
    FROM file_records
    WHERE NOT overlong
), old_records AS (
    SELECT * EXCLUDE (version) FROM records WHERE version = 'TxR'
), new_records AS (
    SELECT * EXCLUDE (version) FROM records WHERE version = 'TxF'
), sorted_out AS (
    SELECT *, 'common' AS side FROM (FROM old_records INTERSECT ALL FROM new_records)
    UNION ALL SELECT *, 'old' FROM (FROM old_records EXCEPT ALL FROM new_records)
    UNION ALL SELECT *, 'new' FROM (FROM new_records EXCEPT ALL FROM old_records)
)
SELECT agent, period, family, serial, count(*) FILTER (side = 'common') AS common,
       count(*) FILTER (side = 'old') AS only_old, count(*) FILTER (side = 'new') AS only_new,
       same_bytes
FROM (SELECT agent, period, family, serial, earlier.content = later.content AS same_bytes
      FROM published_files earlier JOIN published_files later USING (agent, period, family, serial)
      WHERE earlier.version = 'TxR' AND later.version = 'TxF')
LEFT JOIN sorted_out USING (agent, period, family, serial)
GROUP BY ALL
