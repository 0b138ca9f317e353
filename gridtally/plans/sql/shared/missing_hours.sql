-- The hours without a value between each series' first and last day in its own month.
-- uses: hour_values
WITH days AS (
    SELECT agent, period, version, meter_id, flow,
           unnest(generate_series(min(reading_date), max(reading_date), INTERVAL 1 DAY))::DATE
               AS reading_date
    FROM hour_values
    WHERE in_month
    GROUP BY agent, period, version, meter_id, flow
)
SELECT *, unnest(range(1, 25))::INT AS hour_no FROM days
EXCEPT
SELECT agent, period, version, meter_id, flow, reading_date, hour_no
FROM hour_values
WHERE energy IS NOT NULL
