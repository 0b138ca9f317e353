-- uses: readings
SELECT agent, period, version, serial, meter_code, flow
FROM readings
WHERE flow IS DISTINCT FROM 'OA'
