-- The monthly rows that rest on one sound factor row, with that row's attributes.
-- uses: monthly_consumption, latest_factors
SELECT monthly.*, voltage_level, importer, exporter
FROM monthly_consumption monthly
JOIN (SELECT *, lower(meter_code) AS meter_id FROM latest_factors)
    USING (agent, period, version, meter_id)
WHERE factor_status = 'ok'
