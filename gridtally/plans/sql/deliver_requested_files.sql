-- uses: run_requests, consumption_report, file_lines, file_records
WITH jobs AS (
    SELECT DISTINCT agent, period, version, choice, IF(choice = '3', family, NULL) AS family,
           '_' || replace(period, '-', '_') || '_' || version AS suffix
    FROM job_requests JOIN run_requests USING (request_id)
    WHERE status = 'ok'
), report_files AS (
    SELECT jobs.*, report, prefix || suffix AS file_stem,
           ['CODIGO SIC', 'IMPO - EXPO'] || headers AS cells
    FROM jobs, (VALUES
        ('monthly', 'Consumo_Mes_aenc', ['CONSUMO_REFERIDO_OR', 'CONSUMO_REFERIDO_STN']),
        ('daily', 'Consumo_Mes_dia_aenc', ['FECHA', 'CONSUMO_REFERIDO_OR'])
    ) kinds(report, prefix, headers)
    WHERE choice = '1'
), first_names AS (
    SELECT agent, period, version, family, name, min((serial, place)) AS seen
    FROM (SELECT *, unnest(cells) AS name, generate_subscripts(cells, 1) AS place
          FROM file_lines WHERE row_in_file = -1)
    GROUP BY ALL
), family_files AS (
    SELECT agent, period, version, choice, family, family || suffix AS file_stem,
           coalesce(list(name ORDER BY seen) FILTER (name IS NOT NULL), []) AS headers
    FROM jobs LEFT JOIN first_names USING (agent, period, version, family)
    WHERE choice = '3'
    GROUP BY ALL
), lines AS (
    SELECT agent, period, version, choice, file_stem, 0::BIGINT AS row_no, cells FROM report_files
    UNION ALL BY NAME
    SELECT agent, period, version, choice, file_stem,
           row_number() OVER (PARTITION BY agent, period, version, report
                              ORDER BY meter_id, flow, reading_date) AS row_no,
           meter_id, flow, reading_date, energy_or,
           IF(report = 'monthly', energy_stn, NULL) AS energy_stn
    FROM report_files JOIN consumption_report USING (agent, period, version, report)
    UNION ALL BY NAME
    SELECT agent, period, version, choice, file_stem, 0 AS row_no,
           ['source_file', 'row_in_file'] || headers AS cells
    FROM family_files
    UNION ALL BY NAME
    SELECT agent, period, version, choice, file_stem,
           row_number() OVER (PARTITION BY agent, period, version, family
                              ORDER BY serial, row_in_file) AS row_no,
           [file_name, row_in_file::VARCHAR] || list_transform(headers, lambda name: cell[name])
               AS cells
    FROM family_files JOIN file_records USING (agent, period, version, family)
    WHERE NOT overlong
)
FROM lines
