-- uses: monthly_consumption
WITH earlier AS (
    SELECT * FROM monthly_consumption WHERE version = 'TxR'
), later AS (
    SELECT * FROM monthly_consumption WHERE version = 'TxF'
), pairs AS (
    SELECT agent, period, meter_id, flow, earlier.energy_stn AS old_stn, later.energy_stn AS new_stn,
           earlier.energy_or AS old_or, later.energy_or AS new_or
    FROM earlier FULL JOIN later USING (agent, period, meter_id, flow)
)
SELECT *, CASE WHEN old_stn IS NULL THEN 'added'
               WHEN new_stn IS NULL THEN 'removed'
               WHEN abs(old_stn - new_stn) > 0.001 THEN 'readings'
               WHEN abs(old_or - new_or) > 0.001 OR (old_or IS NULL) <> (new_or IS NULL) THEN 'factor'
               ELSE 'same' END AS change_kind
FROM pairs SEMI JOIN earlier USING (agent, period) SEMI JOIN later USING (agent, period)
