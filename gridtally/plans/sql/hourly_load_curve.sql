-- uses: hour_cells, meter_status
SELECT agent, period, version, flow, reading_date, hour_no,
       coalesce(sum(energy), 0) AS energy_stn, coalesce(sum(energy / divisor), 0) AS energy_or,
       count(DISTINCT meter_id) FILTER (energy IS NOT NULL) AS meters,
       count(DISTINCT meter_id) FILTER (energy IS NOT NULL AND factor_status IN ('missing', 'invalid'))
           AS unadjusted_meters
FROM hour_cells JOIN meter_status USING (agent, period, version, meter_id)
WHERE flow IS NOT NULL
GROUP BY ALL
