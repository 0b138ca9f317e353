-- uses: listed_files
SELECT path, agent, period, version, family, serial
FROM listed_files SEMI JOIN job_requests USING (agent, period)
