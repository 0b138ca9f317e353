-- What the readings of each meter are divided by, and why.
-- uses: readings, factor_per_meter
WITH meters AS (
    SELECT agent, period, version, meter_id, bool_and(flow IS NOT DISTINCT FROM 'OA') AS exempt
    FROM readings
    GROUP BY ALL
)
SELECT agent, period, version, meter_id,
       CASE WHEN exempt THEN 'exempt'
            WHEN spellings IS NULL THEN 'missing'
            WHEN factor IS NULL OR factor = 0 THEN 'invalid'
            WHEN spellings > 1 THEN 'ambiguous'
            ELSE 'ok' END AS factor_status,
       CASE WHEN exempt THEN 1 WHEN factor <> 0 THEN factor END AS divisor
FROM meters LEFT JOIN factor_per_meter USING (agent, period, version, meter_id)
