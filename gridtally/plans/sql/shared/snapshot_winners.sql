-- One row per code and snapshot.
-- uses: factors
SELECT *, [loss_factor::VARCHAR, voltage_level, importer, exporter] AS attributes
FROM factors
QUALIFY row_number() OVER (
    PARTITION BY agent, period, version, meter_code, serial
    ORDER BY loss_factor DESC NULLS LAST, voltage_level DESC NULLS LAST,
             importer DESC NULLS LAST, exporter DESC NULLS LAST) = 1
