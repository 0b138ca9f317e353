-- uses: dated_readings
SELECT agent, period, version, serial, meter_code, flow, reading_date FROM dated_readings
