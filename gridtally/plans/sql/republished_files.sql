-- uses: listed_files
WITH publications AS (
    SELECT path, published_at, max(size_bytes) AS size
    FROM file_listing SEMI JOIN listed_files USING (path)
    GROUP BY ALL
)
SELECT path, count(*) AS publications, min(published_at) AS first_at, max(published_at) AS last_at,
       first(size ORDER BY published_at) AS first_size, last(size ORDER BY published_at) AS last_size
FROM publications
GROUP BY path
HAVING count(*) > 1
