-- uses: monthly_consumption, daily_consumption
WITH lines AS (
    SELECT *, 'Consumo_Mes_aenc_' AS prefix FROM monthly_consumption
    UNION ALL BY NAME
    SELECT *, 'Consumo_Mes_dia_aenc_' AS prefix FROM daily_consumption
)
SELECT agent, period, version, prefix || replace(period, '-', '_') || '_' || version AS report_name,
       row_number() OVER (PARTITION BY agent, period, version, prefix
                          ORDER BY meter_id, flow, reading_date) - 1 AS row_no,
       meter_id, flow, reading_date, energy_or, energy_stn
FROM lines
