-- uses: listed_files
SELECT DISTINCT agent, period, family FROM listed_files
