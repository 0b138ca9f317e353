-- uses: listed_files
WITH evidence AS (
    SELECT request_id, choice, count(file.family) > 0 AS has_period,
           list_sort(list(file.version) FILTER (file.family = needed)) AS versions,
           count(*) FILTER (file.family = needed AND file.version = request.version) > 0
               AS has_version,
           count(*) FILTER (file.family = 'tfroc' AND file.version = request.version) > 0
               AS has_factors
    FROM (SELECT *, IF(choice = '1', 'aenc', family) AS needed FROM job_requests) request
    LEFT JOIN (SELECT DISTINCT agent, period, version, family FROM listed_files) file
        USING (agent, period)
    GROUP BY request_id, choice
)
SELECT request_id,
       CASE WHEN choice IS NULL OR choice NOT IN ('1', '2', '3') THEN 'bad_choice'
            WHEN NOT has_period THEN 'no_period'
            WHEN choice <> '2' AND versions IS NULL THEN 'no_family'
            WHEN choice <> '2' AND NOT has_version THEN 'no_version'
            WHEN choice = '1' AND NOT has_factors THEN 'no_factors'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'no_version' THEN versions END AS offered_versions
FROM evidence
