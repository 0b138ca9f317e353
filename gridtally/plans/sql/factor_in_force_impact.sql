-- uses: readings, factors, monthly_consumption
WITH snapshots AS (
    SELECT agent, period, version, meter_id, serial AS snapshot, max(loss_factor) AS factor
    FROM factors
    GROUP BY ALL
    HAVING max(loss_factor) <> 0
), in_force AS (
    SELECT agent, period, version, meter_id, serial,
           coalesce(arg_max(factor, snapshot) FILTER (snapshot <= serial),
                    arg_min(factor, snapshot)) AS factor
    FROM (SELECT DISTINCT agent, period, version, meter_id, serial FROM readings)
    JOIN snapshots USING (agent, period, version, meter_id)
    GROUP BY agent, period, version, meter_id, serial
)
SELECT agent, period, version, meter_id, flow, energy_or, sum(energy / factor) AS energy_in_force,
       count(DISTINCT factor) AS factors_used
FROM monthly_consumption
JOIN readings USING (agent, period, version, meter_id, flow)
JOIN in_force USING (agent, period, version, meter_id, serial)
WHERE factor_status = 'ok'
GROUP BY ALL
