-- uses: readings, eligible_meters
SELECT agent, period, version, serial, meter_code, flow
FROM readings SEMI JOIN eligible_meters USING (agent, period, version, meter_id)
