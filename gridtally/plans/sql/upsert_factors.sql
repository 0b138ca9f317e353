-- uses: snapshot_winners
SELECT agent, period, version, meter_code, loss_factor, voltage_level, importer, exporter,
       CASE WHEN serial < max(serial) OVER (PARTITION BY agent, period, version) THEN 'kept'
            WHEN lag(serial) OVER code IS NULL THEN 'inserted'
            WHEN lag(attributes) OVER code IS DISTINCT FROM attributes THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM snapshot_winners
WINDOW code AS (PARTITION BY agent, period, version, meter_code ORDER BY serial)
QUALIFY lead(serial) OVER code IS NULL
