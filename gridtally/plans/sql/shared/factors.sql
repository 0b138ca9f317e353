-- The usable loaded factor rows.
SELECT * REPLACE (CASE WHEN NOT isnan(loss_factor) THEN loss_factor END AS loss_factor),
       lower(meter_code) AS meter_id
FROM loss_factors
WHERE meter_code IS NOT NULL
