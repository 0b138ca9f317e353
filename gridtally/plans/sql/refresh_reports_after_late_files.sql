-- uses: readings, factors, monthly_consumption
WITH early_spellings AS (
    SELECT agent, period, version, meter_id, meter_code,
           first(loss_factor ORDER BY serial DESC, loss_factor DESC NULLS LAST) AS loss_factor
    FROM factors
    WHERE published_at < '2024-02-12'
    GROUP BY ALL
), early_factors AS (
    SELECT agent, period, version, meter_id, count(*) AS spellings,
           CASE WHEN count(loss_factor) = count(*) THEN nullif(sum(loss_factor), 0) END AS factor
    FROM early_spellings
    GROUP BY ALL
), early_series AS (
    SELECT agent, period, version, meter_id, flow, sum(energy) AS energy,
           bool_and(flow IS NOT DISTINCT FROM 'OA')
               OVER (PARTITION BY agent, period, version, meter_id) AS exempt
    FROM readings
    WHERE published_at < '2024-02-12'
    GROUP BY agent, period, version, meter_id, flow
), first_report AS (
    SELECT agent, period, version, meter_id, flow, IF(exempt, energy, energy / factor) AS previous_or,
           CASE WHEN exempt THEN 'exempt'
                WHEN spellings IS NULL THEN 'missing'
                WHEN factor IS NULL THEN 'invalid'
                WHEN spellings > 1 THEN 'ambiguous'
                ELSE 'ok' END AS previous_status
    FROM early_series LEFT JOIN early_factors USING (agent, period, version, meter_id)
), scopes AS (
    SELECT agent, period, version, max(published_at) >= '2024-02-12' AS refreshed
    FROM (FROM readings UNION ALL BY NAME FROM factors)
    GROUP BY ALL
)
SELECT monthly_consumption.*, refreshed, previous_or, previous_status
FROM monthly_consumption
JOIN scopes USING (agent, period, version)
LEFT JOIN first_report USING (agent, period, version, meter_id, flow)
