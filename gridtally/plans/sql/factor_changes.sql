-- uses: snapshot_winners
SELECT agent, period, version, meter_code, serial,
       IF(lag(serial) OVER code IS NULL, 'insert', 'update') AS change_kind,
       loss_factor, voltage_level, importer, exporter, lag(loss_factor) OVER code AS previous_factor
FROM snapshot_winners
WINDOW code AS (PARTITION BY agent, period, version, meter_code ORDER BY serial)
QUALIFY lag(attributes) OVER code IS DISTINCT FROM attributes
