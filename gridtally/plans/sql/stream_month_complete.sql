-- uses: listed_files
WITH first_factors AS (
    SELECT agent, period, version, min(first_at) AS factors_at
    FROM listed_files
    WHERE family = 'tfroc'
    GROUP BY ALL
)
SELECT agent, period, version, min(first_at) AS started_at,
       greatest(max(first_at), factors_at) AS complete_at
FROM listed_files JOIN first_factors USING (agent, period, version)
WHERE family = 'aenc' AND is_daily
GROUP BY agent, period, version, factors_at
HAVING count(*) = day(last_day(min(reading_date)))
