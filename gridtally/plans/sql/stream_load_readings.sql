-- uses: published_files, checked_records
SELECT file.agent, file.period, file.version, file.serial,
       count(row_in_file) FILTER (reason IS NULL) AS accepted, count(reason) AS rejected,
       coalesce(sum(list_sum(numbers)) FILTER (reason IS NULL), 0) AS energy_stn
FROM published_files file LEFT JOIN checked_records USING (path)
WHERE file.family = 'aenc'
GROUP BY ALL
