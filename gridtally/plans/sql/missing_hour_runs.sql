-- uses: missing_hours
WITH islands AS (
    SELECT *, day(reading_date) * 24 + hour_no AS moment,
           moment - row_number() OVER (
               PARTITION BY agent, period, version, meter_id, flow ORDER BY moment) AS island
    FROM missing_hours
)
SELECT agent, period, version, meter_id, flow,
       min(reading_date) AS start_date, arg_min(hour_no, moment) AS start_hour,
       max(reading_date) AS end_date, arg_max(hour_no, moment) AS end_hour, count(*) AS run_hours
FROM islands
GROUP BY agent, period, version, meter_id, flow, island
