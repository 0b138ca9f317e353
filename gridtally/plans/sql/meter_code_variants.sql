WITH codes AS (
    SELECT *, lower(meter_code) AS meter_id, trim(meter_id, ' ' || chr(9) || chr(160)) AS clean_code
    FROM (SELECT agent, meter_code, true AS is_reading FROM meter_readings
          UNION ALL
          SELECT agent, meter_code, false FROM loss_factors)
    WHERE meter_code IS NOT NULL
)
SELECT agent, clean_code, list_sort(list(DISTINCT meter_code)) AS codes,
       count(DISTINCT meter_id) AS meter_ids,
       count(*) FILTER (meter_id <> clean_code AND is_reading) AS padded_readings,
       count(*) FILTER (meter_id <> clean_code AND NOT is_reading) AS padded_factors
FROM codes
GROUP BY agent, clean_code
HAVING count(DISTINCT meter_code) > 1
