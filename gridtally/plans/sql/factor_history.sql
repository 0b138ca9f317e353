-- uses: snapshot_winners
WITH marked AS (
    SELECT *, lag(attributes) OVER code IS DISTINCT FROM attributes AS starts,
           lead(period) OVER code AS next_period, lead(serial) OVER code AS next_serial
    FROM snapshot_winners
    WINDOW code AS (PARTITION BY agent, version, meter_code ORDER BY period, serial)
), spells AS (
    SELECT *, sum(starts::INT) OVER (
               PARTITION BY agent, version, meter_code ORDER BY period, serial) AS spell
    FROM marked
)
SELECT agent, version, meter_code,
       first(period ORDER BY period, serial) AS from_period,
       first(serial ORDER BY period, serial) AS from_serial,
       last(next_period ORDER BY period, serial) AS until_period,
       last(next_serial ORDER BY period, serial) AS until_serial,
       loss_factor, voltage_level, importer, exporter, count(*) AS snapshots
FROM spells
GROUP BY agent, version, meter_code, spell, loss_factor, voltage_level, importer, exporter
