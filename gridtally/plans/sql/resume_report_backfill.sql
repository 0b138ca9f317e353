-- uses: monthly_consumption, daily_consumption
WITH daily AS (
    SELECT agent, period, version, count(*) AS daily_rows FROM daily_consumption GROUP BY ALL
)
SELECT agent, period, version, daily_rows, count(*) AS monthly_rows,
       sum(energy_stn) AS energy_stn, sum(energy_or) AS energy_or,
       IF(period = (SELECT min(period) FROM daily), 1, 2) AS attempt
FROM monthly_consumption JOIN daily USING (agent, period, version)
GROUP BY agent, period, version, daily_rows
