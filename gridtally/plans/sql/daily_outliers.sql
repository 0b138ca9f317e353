-- uses: readings
WITH days AS (
    SELECT agent, period, version, meter_id, flow, reading_date,
           CASE isodow(reading_date) WHEN 6 THEN 'saturday' WHEN 7 THEN 'sunday'
                ELSE 'weekday' END AS day_type,
           sum(energy) AS energy_stn
    FROM readings
    WHERE flow IS NOT NULL
    GROUP BY ALL
), typical AS (
    SELECT agent, period, version, meter_id, flow, day_type, median(energy_stn) AS typical_energy
    FROM days
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT days.*, typical_energy, IF(energy_stn > typical_energy, 'high', 'low') AS direction
FROM days JOIN typical USING (agent, period, version, meter_id, flow, day_type)
WHERE abs(energy_stn - typical_energy) > 0.0001 + 0.5 * abs(typical_energy)
