-- uses: readings, daily_consumption
WITH ages AS (
    SELECT agent, period, version, min(published_at) AS first_at FROM readings GROUP BY ALL
)
SELECT agent, period, meter_id, flow, reading_date, version, energy_or, factor_status
FROM daily_consumption JOIN ages USING (agent, period, version)
QUALIFY rank() OVER (
    PARTITION BY agent, period, reading_date ORDER BY first_at DESC, version DESC) = 1
