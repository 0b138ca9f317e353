-- uses: listed_files
WITH inputs AS (
    SELECT *, count(*) OVER (PARTITION BY agent, period, version, serial) = 1 AS alone
    FROM listed_files
    WHERE family IN ('aenc', 'tfroc')
), counts AS (
    SELECT agent, period, version,
           count(*) FILTER (family = 'aenc') AS reading_files,
           count(*) FILTER (family = 'tfroc') AS factor_files,
           count(*) FILTER (family = 'aenc' AND alone) AS unpaired_readings,
           count(*) FILTER (family = 'tfroc' AND alone) AS unpaired_factors,
           count(*) FILTER (family = 'aenc' AND reading_date IS NULL) AS undated_readings
    FROM inputs
    GROUP BY ALL
)
SELECT *, CASE WHEN reading_files = 0 THEN 'no_readings'
               WHEN factor_files = 0 THEN 'no_factors'
               WHEN undated_readings > 0 THEN 'bad_dates'
               ELSE 'ready' END AS status
FROM counts
