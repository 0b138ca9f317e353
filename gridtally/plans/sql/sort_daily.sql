-- uses: daily_consumption
SELECT * FROM daily_consumption ORDER BY agent, period, version, meter_id, flow, reading_date
