-- uses: readings
SELECT agent, period, version, meter_id, count(*) AS reading_rows,
       count(*) FILTER (flow = 'OA') AS embedded_rows,
       count(*) FILTER (flow IS NULL) AS null_flow_rows
FROM readings
GROUP BY ALL
HAVING bool_or(flow IS DISTINCT FROM 'OA')
