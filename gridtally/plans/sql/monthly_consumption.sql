-- uses: readings, meter_status
SELECT agent, period, version, meter_id, flow, sum(energy / divisor) AS energy_or,
       sum(energy) AS energy_stn, factor_status
FROM readings JOIN meter_status USING (agent, period, version, meter_id)
WHERE flow IS NOT NULL
GROUP BY ALL
