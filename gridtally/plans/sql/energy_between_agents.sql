-- uses: sound_series
SELECT period, version, importer, exporter, count(DISTINCT meter_id) AS meters,
       coalesce(sum(energy_or) FILTER (flow = 'I'), 0) AS received_or,
       coalesce(sum(energy_or) FILTER (flow = 'E'), 0) AS returned_or
FROM sound_series
WHERE flow IN ('I', 'E') AND importer = agent
GROUP BY ALL
