-- uses: daily_consumption
SELECT agent, period, version, meter_id, flow, reading_date, energy_or,
       sum(energy_or) OVER series AS to_date_or, count(*) OVER last_week AS week_days,
       avg(energy_or) OVER last_week AS week_mean_or
FROM daily_consumption
WINDOW series AS (PARTITION BY agent, period, version, meter_id, flow ORDER BY reading_date),
       last_week AS (series RANGE INTERVAL 6 DAYS PRECEDING)
