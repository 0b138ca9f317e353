SELECT agent, period, version, serial, meter_code, flow, lower(meter_code) AS meter_id
FROM meter_readings
