-- uses: hour_values
WITH imports AS (
    SELECT * FROM hour_values WHERE flow = 'I' AND energy IS NOT NULL
), peaks AS (
    SELECT agent, period, version, reading_date, hour_no, round(sum(energy), 3) AS peak_total
    FROM imports
    GROUP BY agent, period, version, reading_date, hour_no
    QUALIFY row_number() OVER (
        PARTITION BY agent, period, version ORDER BY peak_total DESC, reading_date, hour_no) = 1
)
SELECT agent, period, version, meter_id, reading_date AS peak_date, hour_no AS peak_hour, peak_total,
       energy, energy / nullif(peak_total, 0) AS peak_share
FROM imports JOIN peaks USING (agent, period, version, reading_date, hour_no)
