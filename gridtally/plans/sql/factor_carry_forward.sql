-- uses: monthly_consumption, factor_per_meter
SELECT report.agent, report.period, report.version, report.meter_id, flow, factor_status, energy_stn,
       max(source.period) AS source_period, arg_max(factor, source.period) AS carried_factor,
       energy_stn / arg_max(factor, source.period) AS estimated_or
FROM monthly_consumption report
LEFT JOIN (FROM factor_per_meter WHERE spellings = 1 AND factor <> 0) source
    ON source.agent = report.agent AND source.version = report.version
   AND source.meter_id = report.meter_id AND source.period < report.period
WHERE factor_status IN ('missing', 'invalid')
GROUP BY 1, 2, 3, 4, 5, 6, 7
