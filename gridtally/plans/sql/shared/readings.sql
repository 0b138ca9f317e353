-- The usable loaded readings.
-- uses: dated_readings
SELECT *, coalesce(list_sum(hours), 0) AS energy,
       strftime(reading_date, '%Y-%m') = period AS in_month
FROM dated_readings
WHERE meter_code IS NOT NULL AND reading_date IS NOT NULL
