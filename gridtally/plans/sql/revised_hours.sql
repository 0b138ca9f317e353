-- uses: hour_values
SELECT agent, period, meter_id, flow, reading_date, hour_no,
       earlier.energy AS old_energy, later.energy AS new_energy
FROM hour_values earlier
JOIN hour_values later USING (agent, period, meter_id, flow, reading_date, hour_no)
WHERE earlier.version = 'TxR' AND later.version = 'TxF'
  AND (abs(old_energy - new_energy) > 0.001 OR (old_energy IS NULL) <> (new_energy IS NULL))
