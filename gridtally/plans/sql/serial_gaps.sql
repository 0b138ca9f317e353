-- uses: listed_files
WITH calendar AS (
    SELECT DISTINCT agent, period, version, family,
           unnest(generate_series(date_trunc('month', reading_date), last_day(reading_date),
                                  INTERVAL 1 DAY))::DATE AS reading_date
    FROM listed_files
    WHERE is_daily
), absent AS (
    SELECT * FROM calendar
    EXCEPT
    SELECT agent, period, version, family, reading_date FROM listed_files WHERE is_daily
), islands AS (
    SELECT *, day(reading_date) - row_number() OVER (
               PARTITION BY agent, period, version, family ORDER BY reading_date) AS island
    FROM absent
)
SELECT agent, period, version, family, min(reading_date) AS first_day,
       max(reading_date) AS last_day, count(*)::INT AS missing_days
FROM islands
GROUP BY agent, period, version, family, island
