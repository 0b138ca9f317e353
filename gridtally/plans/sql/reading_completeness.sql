-- uses: hour_values
SELECT agent, period, version, meter_id, flow, count(DISTINCT reading_date) AS days_present,
       count(energy) AS hours_present, count(*) FILTER (round(energy, 3) = 0) AS zero_hours,
       count(*) FILTER (round(energy, 3) < 0) AS negative_hours,
       24 * day(last_day(min(reading_date))) AS expected_hours,
       hours_present / expected_hours AS completeness
FROM hour_values
WHERE in_month
GROUP BY agent, period, version, meter_id, flow
