-- uses: listed_files
SELECT agent, period, version, family, min(serial) AS first_serial, max(serial) AS last_serial,
       min(serial) || ' - ' || max(serial) AS serial_range, count(*) AS files
FROM listed_files
GROUP BY ALL
