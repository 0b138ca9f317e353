-- uses: monthly_consumption
SELECT agent, period, version, flow,
       row_number() OVER (peers ORDER BY round(energy_or, 3) DESC, meter_id)::INT AS place,
       meter_id, energy_or,
       CASE WHEN abs(sum(energy_or) OVER peers) > 0.001
            THEN energy_or / sum(energy_or) OVER peers END AS energy_share
FROM monthly_consumption
WHERE energy_or IS NOT NULL
WINDOW peers AS (PARTITION BY agent, period, version, flow)
QUALIFY place <= 5
