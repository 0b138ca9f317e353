-- One row per usable reading and hour.
-- uses: readings
SELECT agent, period, version, meter_id, flow, reading_date, in_month,
       generate_subscripts(hours, 1)::INT AS hour_no, unnest(hours) AS energy
FROM readings
