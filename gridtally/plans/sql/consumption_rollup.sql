-- uses: monthly_consumption
SELECT CASE WHEN agent IS NULL AND period IS NULL THEN 'market'
            WHEN agent IS NULL THEN 'period'
            WHEN period IS NULL THEN 'agent'
            ELSE 'agent_period' END AS grain,
       version, flow, agent, period, count(DISTINCT meter_id) AS meters,
       sum(energy_stn) AS energy_stn, sum(energy_or) AS energy_or,
       coalesce(sum(energy_stn) FILTER (energy_or IS NULL), 0) AS unadjusted_stn
FROM monthly_consumption
GROUP BY version, flow, CUBE (agent, period)
