-- uses: listed_files
WITH dated AS (
    SELECT *, (first_at::DATE - reading_date)::INT AS delay
    FROM listed_files
    WHERE family IN ('aenc', 'tfroc') AND reading_date IS NOT NULL
), compared AS (
    SELECT *, EXISTS (
               FROM dated other
               WHERE other.agent = file.agent AND other.period = file.period
                 AND other.version = file.version AND other.family = file.family
                 AND other.serial > file.serial AND other.first_at < file.first_at) AS overtaken
    FROM dated file
)
SELECT period, version, family, count(*) AS files,
       list_sort(list(delay))[(count(*) * 50 + 99) // 100] AS median_days,
       list_sort(list(delay))[(count(*) * 95 + 99) // 100] AS p95_days,
       max(delay) AS max_days, count(*) FILTER (overtaken) AS out_of_order
FROM compared
GROUP BY period, version, family
