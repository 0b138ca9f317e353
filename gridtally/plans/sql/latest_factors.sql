-- uses: snapshot_winners
SELECT agent, period, version, meter_code, serial, loss_factor, voltage_level, importer, exporter
FROM snapshot_winners
QUALIFY serial = max(serial) OVER (PARTITION BY agent, period, version, meter_code)
