-- uses: readings, meter_status
SELECT agent, period, version, serial, meter_code, flow, energy AS energy_stn, divisor,
       energy / divisor AS energy_or
FROM readings JOIN meter_status USING (agent, period, version, meter_id)
