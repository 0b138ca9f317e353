-- uses: factors
WITH RECURSIVE links AS (
    SELECT importer AS company, exporter AS partner FROM factors WHERE importer IS NOT NULL
    UNION
    SELECT exporter, importer FROM factors WHERE exporter IS NOT NULL
), reached AS (
    SELECT company, company AS member FROM links
    UNION
    SELECT reached.company, partner
    FROM reached JOIN links ON links.company = member
    WHERE partner IS NOT NULL
), partners AS (
    SELECT company, count(DISTINCT partner) FILTER (partner <> company) AS counterparties
    FROM links
    GROUP BY company
)
SELECT company, min(member) AS group_id, count(DISTINCT member) AS group_size, counterparties
FROM reached JOIN partners USING (company)
GROUP BY ALL
