-- uses: latest_factors
SELECT agent, period, version, lower(meter_code) AS meter_id,
       CASE WHEN bool_and(loss_factor IS NOT NULL) THEN sum(loss_factor) END AS factor,
       count(*) AS spellings
FROM latest_factors
GROUP BY ALL
