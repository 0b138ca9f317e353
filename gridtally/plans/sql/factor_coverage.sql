-- uses: monthly_consumption, factor_per_meter
WITH meters AS (
    SELECT agent, period, version, meter_id, factor_status, energy_stn FROM monthly_consumption
    UNION ALL
    SELECT agent, period, version, meter_id, 'unused', 0
    FROM factor_per_meter ANTI JOIN monthly_consumption USING (agent, period, version, meter_id)
), counted AS (
    SELECT agent, period, version, factor_status, count(DISTINCT meter_id) AS meters,
           sum(energy_stn) AS energy_stn
    FROM meters
    GROUP BY ALL
)
SELECT *, meters / sum(meters) OVER (PARTITION BY agent, period, version) AS meter_share
FROM counted
