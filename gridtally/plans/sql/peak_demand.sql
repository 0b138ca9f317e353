-- uses: hour_values
SELECT agent, period, version, meter_id, flow, max(energy) AS peak_energy,
       first(reading_date ORDER BY energy DESC, reading_date, hour_no) AS peak_date,
       first(hour_no ORDER BY energy DESC, reading_date, hour_no) AS peak_hour,
       count(*) AS hours_present, avg(energy) AS mean_energy,
       CASE WHEN max(energy) > 0 THEN avg(energy) / max(energy) END AS load_factor
FROM (SELECT * REPLACE (round(energy, 3) AS energy) FROM hour_values WHERE energy IS NOT NULL)
GROUP BY agent, period, version, meter_id, flow
