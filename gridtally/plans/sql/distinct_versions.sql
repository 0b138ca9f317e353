-- uses: listed_files
SELECT DISTINCT agent, period, version, family FROM listed_files
