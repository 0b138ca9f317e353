SELECT agent, period, version, meter_code,
       CASE WHEN NOT isnan(loss_factor) THEN loss_factor END AS loss_factor,
       voltage_level, importer, exporter,
       count(*) AS occurrences, min(serial) AS first_serial, max(serial) AS last_serial
FROM loss_factors
GROUP BY ALL
