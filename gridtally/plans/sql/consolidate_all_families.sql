-- uses: file_records, header_columns
SELECT agent, period, version, family, column_name, count(row_in_file) AS records,
       count(cell[column_name]) AS filled, count(DISTINCT cell[column_name]) AS distinct_values,
       coalesce(sum(length(cell[column_name])), 0)::BIGINT AS total_chars
FROM header_columns
LEFT JOIN (FROM file_records WHERE NOT overlong) USING (agent, period, version, family)
GROUP BY agent, period, version, family, column_name
