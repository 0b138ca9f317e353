-- uses: checked_records
WITH accepted AS (
    SELECT agent, period, version, family, serial, reading_date, meter_code,
           lower(meter_code) AS meter_id, cell['IMPO - EXPO'] AS flow, numbers
    FROM checked_records
    WHERE reason IS NULL
), latest AS (
    SELECT *, numbers[1] AS loss_factor
    FROM accepted
    WHERE family = 'tfroc'
    QUALIFY row_number() OVER (PARTITION BY agent, period, version, meter_code
                               ORDER BY serial DESC, numbers[1] DESC NULLS LAST) = 1
), meter_factors AS (
    SELECT agent, period, version, meter_id, count(*) AS spellings,
           CASE WHEN count(loss_factor) = count(*) THEN nullif(sum(loss_factor), 0) END AS factor
    FROM latest
    GROUP BY ALL
), flagged AS (
    SELECT *, bool_and(flow IS NOT DISTINCT FROM 'OA')
                  OVER (PARTITION BY agent, period, version, meter_id) AS exempt
    FROM accepted
    WHERE family = 'aenc'
), totals AS (
    SELECT agent, period, version, meter_id, flow, exempt, reading_date,
           coalesce(sum(list_sum(numbers)), 0) AS energy_stn
    FROM flagged
    WHERE flow IS NOT NULL
    GROUP BY agent, period, version, meter_id, flow, exempt, ROLLUP (reading_date)
)
SELECT IF(reading_date IS NULL, 'monthly', 'daily') AS report,
       agent, period, version, meter_id, flow, reading_date,
       IF(exempt, energy_stn, energy_stn / factor) AS energy_or, energy_stn,
       CASE WHEN exempt THEN 'exempt'
            WHEN spellings IS NULL THEN 'missing'
            WHEN factor IS NULL THEN 'invalid'
            WHEN spellings > 1 THEN 'ambiguous'
            ELSE 'ok' END AS factor_status
FROM totals LEFT JOIN meter_factors USING (agent, period, version, meter_id)
