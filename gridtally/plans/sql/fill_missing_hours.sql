-- uses: hour_values, missing_hours
WITH means AS (
    SELECT agent, period, version, meter_id, flow, gap.reading_date, hour_no,
           avg(energy) FILTER (isodow(known.reading_date) = isodow(gap.reading_date)) AS by_weekday,
           avg(energy) AS by_month
    FROM missing_hours gap
    JOIN (FROM hour_values WHERE in_month) known
        USING (agent, period, version, meter_id, flow, hour_no)
    GROUP BY 1, 2, 3, 4, 5, 6, 7
)
SELECT * EXCLUDE (by_weekday, by_month), coalesce(by_weekday, by_month) AS estimate,
       CASE WHEN by_weekday IS NOT NULL THEN 'weekday' WHEN by_month IS NOT NULL THEN 'month'
            ELSE 'none' END AS basis
FROM means
