-- uses: listed_files
WITH listed AS (
    SELECT agent, period, version, family, serial, last_at AS listed_at
    FROM listed_files
    WHERE family IN ('aenc', 'tfroc')
), loaded AS (
    SELECT agent, period, version, family, serial, max(published_at) AS loaded_at, count(*) AS n
    FROM (SELECT agent, period, version, 'aenc' AS family, serial, published_at FROM meter_readings
          UNION ALL
          SELECT agent, period, version, 'tfroc', serial, published_at FROM loss_factors)
    GROUP BY ALL
)
SELECT agent, period, version, family, serial,
       CASE WHEN n IS NULL THEN 'not_loaded'
            WHEN listed_at IS NULL THEN 'not_listed'
            WHEN listed_at > loaded_at THEN 'stale'
            ELSE 'ok' END AS status,
       listed_at, loaded_at, coalesce(n, 0) AS loaded_rows
FROM listed FULL JOIN loaded USING (agent, period, version, family, serial)
