-- uses: readings
WITH copies AS (
    SELECT *, row_number() OVER (
               PARTITION BY agent, period, version, meter_id, flow, reading_date, hours) AS copy_no
    FROM readings
    WHERE flow IS NOT NULL
)
SELECT agent, period, version, meter_id, flow, reading_date, count(*) AS row_count,
       count(*) FILTER (copy_no = 1) AS distinct_curves, sum(energy) AS energy_stn,
       sum(energy) FILTER (copy_no = 1) AS energy_once
FROM copies
GROUP BY ALL
HAVING count(*) > 1
