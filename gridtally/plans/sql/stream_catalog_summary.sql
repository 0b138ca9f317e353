-- uses: listed_files
SELECT agent, period, version, family, min(serial) || ' - ' || max(serial) AS serial_range,
       count(*) AS files, max(last_at) AS last_published_at
FROM listed_files
GROUP BY ALL
