-- uses: hour_values
SELECT agent, meter_id, flow,
       CASE isodow(reading_date) WHEN 6 THEN 'saturday' WHEN 7 THEN 'sunday'
            ELSE 'weekday' END AS day_type,
       hour_no, count(*) AS samples, avg(energy) AS mean_energy, min(energy) AS least_energy,
       max(energy) AS greatest_energy
FROM hour_values
WHERE version = 'TxF' AND energy IS NOT NULL
GROUP BY ALL
