-- uses: listed_files
SELECT agent, period, family, list_sort(list(DISTINCT version)) AS versions,
       count(DISTINCT version) AS version_count
FROM listed_files
GROUP BY ALL
