-- uses: factors
SELECT agent, period, version, serial, meter_id, count(*) AS row_count,
       count(DISTINCT meter_code) AS spellings,
       count(DISTINCT (loss_factor, voltage_level, importer, exporter)) AS variants,
       min(loss_factor) AS least_factor, max(loss_factor) AS greatest_factor
FROM factors
GROUP BY ALL
HAVING count(*) > 1
