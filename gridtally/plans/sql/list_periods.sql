-- uses: file_catalog
SELECT agent, period, string_split(period, '-')[1] AS period_year,
       string_split(period, '-')[2] AS period_month, count(*) AS files
FROM file_catalog
GROUP BY ALL
