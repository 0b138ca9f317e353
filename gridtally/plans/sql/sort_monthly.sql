-- uses: monthly_consumption
SELECT * FROM monthly_consumption ORDER BY agent, period, version, meter_id, flow
