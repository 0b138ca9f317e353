-- The distinct valid files of the listing, with their first and last sighting.
-- uses: named_paths
SELECT path, agent, period, version, family, serial, reading_date,
       coalesce(strftime(reading_date, '%Y-%m') = period
                AND strftime(reading_date, '%m%d') = serial, false) AS is_daily,
       min(published_at) AS first_at, max(published_at) AS last_at
FROM file_listing JOIN named_paths USING (path)
WHERE is_valid
GROUP BY ALL
