-- uses: sound_series
SELECT agent, period, version, voltage_level, flow, count(DISTINCT meter_id) AS meters,
       sum(energy_stn) AS energy_stn, sum(energy_or) AS energy_or,
       sum(energy_stn - energy_or) AS loss_energy,
       CASE WHEN abs(sum(energy_or)) > 0.001 THEN sum(energy_stn) / sum(energy_or) END
           AS effective_factor
FROM sound_series
GROUP BY ALL
