-- uses: readings, monthly_consumption
WITH months AS (
    SELECT agent, period, version, meter_id, flow, energy_or,
           TRY_CAST(period || '-01' AS DATE) AS first_day,
           count(DISTINCT reading_date) AS days_present
    FROM monthly_consumption JOIN readings USING (agent, period, version, meter_id, flow)
    WHERE regexp_full_match(period, '\d{4}-(0[1-9]|1[0-2])')
    GROUP BY ALL
), previous AS (
    SELECT agent, version, meter_id, flow, (first_day + INTERVAL 1 MONTH)::DATE AS first_day,
           energy_or AS previous_or, days_present AS previous_days
    FROM months
)
SELECT agent, period, version, meter_id, flow, energy_or, days_present, previous_or, previous_days,
       CASE WHEN abs(previous_or) > 0.001
            THEN (energy_or / days_present) / (previous_or / previous_days) END AS daily_ratio
FROM months LEFT JOIN previous USING (agent, version, meter_id, flow, first_day)
