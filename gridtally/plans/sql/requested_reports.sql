-- uses: monthly_consumption
SELECT monthly_consumption.*, count(*) AS requests, max(requested_at) AS last_requested_at
FROM monthly_consumption JOIN job_requests USING (agent, period, version)
WHERE choice = '1'
GROUP BY ALL
