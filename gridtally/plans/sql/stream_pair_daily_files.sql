-- uses: listed_files
SELECT agent, period, version, serial, reading.first_at AS readings_at, factor.first_at AS factors_at,
       CASE WHEN readings_at IS NULL THEN 'no_readings'
            WHEN factors_at IS NULL THEN 'no_factors'
            WHEN factors_at BETWEEN readings_at - INTERVAL 24 HOURS
                                AND readings_at + INTERVAL 24 HOURS THEN 'paired'
            ELSE 'late' END AS status
FROM (FROM listed_files WHERE family = 'aenc') reading
FULL JOIN (FROM listed_files WHERE family = 'tfroc') factor USING (agent, period, version, serial)
