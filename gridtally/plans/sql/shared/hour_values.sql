-- One row per series, day and hour. The energy is null where the hour has no value.
-- uses: hour_cells
SELECT agent, period, version, meter_id, flow, reading_date, in_month, hour_no, sum(energy) AS energy
FROM hour_cells
WHERE flow IS NOT NULL
GROUP BY ALL
