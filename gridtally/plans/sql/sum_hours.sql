-- uses: readings
SELECT agent, period, version, serial, meter_code, flow, energy AS energy_stn FROM readings
