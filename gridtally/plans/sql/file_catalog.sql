-- uses: named_paths
SELECT path, agent, period, file_name, family, serial, version, is_valid
FROM named_paths
WHERE path IN (SELECT path FROM file_listing)
