-- uses: hour_values
WITH measured AS (
    SELECT * REPLACE (round(energy, 3) + 0 AS energy),
           (reading_date - DATE '1970-01-01') * 24 + hour_no AS moment
    FROM hour_values
    WHERE energy IS NOT NULL
), islands AS (
    SELECT *, moment - row_number() OVER (
               PARTITION BY agent, period, version, meter_id, flow, energy ORDER BY moment) AS island
    FROM measured
)
SELECT agent, period, version, meter_id, flow, min(reading_date) AS start_date,
       arg_min(hour_no, moment) AS start_hour, count(*) AS run_hours, energy
FROM islands
GROUP BY agent, period, version, meter_id, flow, energy, island
HAVING count(*) >= 24
