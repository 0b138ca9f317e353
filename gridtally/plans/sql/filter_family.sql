-- uses: listed_files
SELECT path, agent, period, version, family, serial FROM listed_files WHERE family = 'aenc'
