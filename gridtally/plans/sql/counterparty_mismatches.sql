-- uses: readings
WITH sides AS (
    SELECT period, version, meter_id, reading_date, agent, sum(energy) AS energy
    FROM readings
    GROUP BY ALL
)
SELECT period, version, meter_id, reading_date, list(agent ORDER BY agent) AS agents,
       min(energy) AS least_energy, max(energy) AS greatest_energy
FROM sides
GROUP BY ALL
HAVING max(energy) - min(energy) > 0.001
