-- uses: readings, factor_per_meter
SELECT agent, period, version, serial, meter_code, flow, factor, spellings
FROM readings LEFT JOIN factor_per_meter USING (agent, period, version, meter_id)
