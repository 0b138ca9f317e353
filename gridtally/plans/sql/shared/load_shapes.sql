-- Each importing meter's median hours as shares of their sum.
-- uses: hour_values
WITH medians AS (
    SELECT agent, meter_id, hour_no, median(energy) AS energy
    FROM hour_values
    WHERE version = 'TxF' AND flow = 'I'
    GROUP BY ALL
), curves AS (
    SELECT agent, meter_id, sum(energy) AS day_energy, list(energy ORDER BY hour_no) AS curve
    FROM medians
    GROUP BY ALL
    HAVING count(energy) = 24 AND sum(energy) > 0.001
)
SELECT agent, meter_id, day_energy, list_transform(curve, lambda energy: energy / day_energy) AS shape
FROM curves
